-- The place, name and text of each source column but the id.
list_transform(
    json_keys(to_json(struct_pack(${order_details}))),
    lambda name, place: {'place': place, 'name': name, 'value': to_json(struct_pack(${order_details})) ->> name}
)
