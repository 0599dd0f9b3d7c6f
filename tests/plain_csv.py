"""Character-by-character CSV parser used as a reference implementation for the parallel reader."""

from collections.abc import Iterator

from orderkiln.functions.parsing import MISSING_TOKENS


def plain_records(text: str) -> list[dict | str]:
    """Return each CSV record as a dict of non-missing values by column name, or as raw text if malformed."""
    records = [
        (raw, fields)
        for raw, fields in _split_records(text.removeprefix("\ufeff"))
        if raw
    ]
    header, column_names = records[0] if records else (None, None)
    return [
        (
            raw
            if column_names is None or fields is None or len(fields) > len(column_names)
            else {
                name: value
                for name, value in zip(column_names, fields)
                if value and value not in MISSING_TOKENS
            }
        )
        for raw, fields in records
        if raw != header
    ]


def _split_records(text: str) -> Iterator[tuple[str, list[str] | None]]:
    start = 0
    fields = [""]
    state = "start"
    is_valid = True
    for index, character in enumerate(text + "\n"):
        if state == "quoted" and character == '"':
            state = "closed"
        elif state == "quoted" or (state, character) == ("closed", '"'):
            fields[-1], state = fields[-1] + character, "quoted"
        elif (state, character) == ("start", '"'):
            state = "quoted"
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character in "\r\n":
            yield text[start:index], fields if is_valid else None
            start = index + 1
            fields = [""]
            state = "start"
            is_valid = True
        else:
            fields[-1], state, is_valid = (
                fields[-1] + character,
                "plain",
                is_valid and state != "closed",
            )
    yield text[start:].rstrip("\r\n"), None
