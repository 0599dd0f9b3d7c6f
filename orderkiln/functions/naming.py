"""Column naming conventions: exports and operators use snake_case, while stored silver uses camelCase."""

import re


def camel_case(name: str) -> str:
    """Convert snake_case to camelCase, e.g. 'base_price_usd' to 'basePriceUsd'."""
    return re.sub(r"_([^_]*)", lambda match: match[1].capitalize(), name)


def snake_case(name: str) -> str:
    """Convert camelCase to snake_case, e.g. 'basePriceUsd' to 'base_price_usd'."""
    return re.sub(r"(?<=[a-z0-9])[A-Z]", lambda match: "_" + match[0].lower(), name)
