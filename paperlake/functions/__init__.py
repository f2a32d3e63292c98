"""Column-expression helpers shared by the operators."""

from paperlake.functions.columns import (
    blank_to_null,
    doi_key,
    hex16,
    iso_date,
    name_key,
    utc_instant,
)

__all__ = ["blank_to_null", "doi_key", "hex16", "iso_date", "name_key", "utc_instant"]
