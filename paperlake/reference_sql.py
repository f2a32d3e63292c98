"""Index of the reference SQL kept beside the operators, keyed by query name."""

from paperlake.operators.etl_reference import REFERENCE_SQL as _ETL
from paperlake.operators.related_reference import REFERENCE_SQL as _RELATED
from paperlake.operators.search_reference import REFERENCE_SQL as _SEARCH
from paperlake.operators.selection_reference import REFERENCE_SQL as _SELECTION
from paperlake.operators.stats_reference import REFERENCE_SQL as _STATS
from paperlake.operators.text_reference import REFERENCE_SQL as _TEXT

ALL: dict[str, str] = {**_ETL, **_STATS, **_TEXT, **_SELECTION, **_SEARCH, **_RELATED}
