"""Column expressions that derive metadata from file names and sizes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemart.functions.recoding import recode_by_rules

EXAM_FILES = "enem"
ITEM_FILES = "itens-prova"
CENSUS_FILES = "censo-escolar"
# File name substrings that identify each dataset, in order of precedence.
DATASET_MARKERS = {"enem": EXAM_FILES, "itens": ITEM_FILES, "ed_basica": CENSUS_FILES}
YEAR_PATTERN = "[0-9]{4}"
BYTES_PER_UNIT = {"b": 1, "kb": 1024, "mb": 1024**2, "gb": 1024**3}


def base_name(path: str) -> Column:
    """Return the part of the path after the last '/'."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: str) -> Column:
    """Return the part of the path before the last '/', or an empty string if there is none."""
    return F.regexp_extract(path, "(?s)^(.*)/", 1)


def infer_dataset(file_name: str) -> Column:
    """Infer the dataset from a file name (case-insensitive); null if no marker matches."""
    rules = [(f"(?i){marker}", dataset) for marker, dataset in DATASET_MARKERS.items()]
    return recode_by_rules(file_name, rules, "rlike")


def extract_year(file_name: str) -> Column:
    """Extract the first four consecutive digits of a file name; null if there are none."""
    return F.regexp_substr(file_name, F.lit(YEAR_PATTERN))


def normalize_name(name: str) -> Column:
    """Lowercase a name and replace each run of whitespace with a single underscore."""
    return F.lower(F.regexp_replace(name, r"\s+", "_"))


def convert_bytes(size_bytes: str, unit: str) -> Column:
    """Convert a byte count to b, kb, mb or gb, using powers of 1024."""
    if unit not in BYTES_PER_UNIT:
        raise ValueError(
            f"Unknown size unit {unit!r}; choose from {list(BYTES_PER_UNIT)}"
        )
    return (
        F.col(size_bytes) if unit == "b" else F.col(size_bytes) / BYTES_PER_UNIT[unit]
    )
