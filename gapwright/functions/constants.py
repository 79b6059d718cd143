"""Small lookup tables as constant expressions."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def collection_literal(values: list | dict, data_type: str) -> Column:
    """Build an array or map literal.

    The values are serialized as a single JSON string that the optimizer constant-folds, whereas
    ``F.lit`` would make one JVM call per element.
    """
    return from_json(lit(json.dumps(values, separators=(",", ":"))), data_type)
