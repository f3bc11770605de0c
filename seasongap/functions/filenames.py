"""Season and episode numbers in file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# S01E02, with no digit following.
SEASON_EPISODE_PATTERN = r"[Ss][0-9]{1,4}[Ee][0-9]{1,4}(?![0-9])"

# 1x02, with no digit on either side, which keeps 1920x1080 out.
SHORT_EPISODE_PATTERN = r"(?<![0-9])[0-9]{1,2}[Xx][0-9]{2,3}(?![0-9])"

# S01E02E03 or S01E05-E07: a file that spans several episodes.
MULTI_EPISODE_PATTERN = r"[Ss][0-9]{1,4}[Ee][0-9]{1,4}(?:-?[Ee][0-9]{1,4})++"


def find_tag(file_name: Column | str, *forms: str) -> Column:
    """Generator: the leftmost tag of the first of ``forms`` that occurs, or null.

    It yields exactly one row. As a plain column the search would be copied into every filter and
    expression that uses the tag.
    """
    return F.explode(
        F.array(F.coalesce(*(F.regexp_substr(file_name, F.lit(f)) for f in forms)))
    )


def extract_tag_number(tag: Column | str, place: int) -> Column:
    """A tag's season (``place`` 1), its first episode (2) or its last one (-1)."""
    numbers = F.split(F.translate(tag, "EeXxSs-", "    "), " ")
    return F.element_at(numbers, place).cast("int")
