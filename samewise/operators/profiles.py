"""Record profiles: the text representation of each record that is compared during linking."""

from collections.abc import Collection, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samewise.functions.rows import quoted_col
from samewise.functions.terms import last_segment
from samewise.functions.text import content_tokens, strip_blanks

# Attribute names, a number of leading attributes, or None for all attributes.
Attributes = Sequence[str] | int | None

# The crawl timestamp column. It is metadata, not an attribute of the record.
CRAWL_TIME_COLUMN = "crawled_at"


class ProfileForm(Enum):
    """Profile format: values only, or values with the attribute names, the id's last segment, or both."""

    LABELLED = "labelled"
    VALUES = "values"
    ID_VALUES = "id_values"
    ID_LABELLED = "id_labelled"

    @property
    def has_labels(self) -> bool:
        return self in (ProfileForm.LABELLED, ProfileForm.ID_LABELLED)

    @property
    def has_id(self) -> bool:
        return self in (ProfileForm.ID_VALUES, ProfileForm.ID_LABELLED)


def attribute_names(records: DataFrame, attributes: Attributes) -> list[str]:
    """Resolve an attribute selection to column names. The first column of ``records`` is the id."""
    available = [name for name in records.columns[1:] if name != CRAWL_TIME_COLUMN]
    if attributes is None:
        return available
    if isinstance(attributes, int):
        if not 1 <= attributes <= len(available):
            raise ValueError(f"cannot take {attributes} of the attributes {available}")
        return available[:attributes]
    if not attributes or not set(attributes) <= set(available):
        raise ValueError(
            f"{attributes} is not a choice among the attributes {available}"
        )
    return list(attributes)


def profile_text(
    attributes: Sequence[str],
    form: ProfileForm = ProfileForm.LABELLED,
    id_column: str = "id",
) -> Column:
    """Concatenate the non-null attributes with spaces, replace commas with spaces and trim the result."""
    parts = [quoted_col(name).cast("string") for name in attributes]
    if form.has_labels:
        parts = [
            F.concat(F.lit(f"{name} "), part) for name, part in zip(attributes, parts)
        ]
    text = strip_blanks(F.replace(F.concat_ws(" ", *parts), F.lit(","), F.lit(" ")))
    if form.has_id:
        return F.concat_ws(
            " ", last_segment(quoted_col(id_column).cast("string")), text
        )
    return text


def record_profiles(
    records: DataFrame,
    attributes: Attributes = None,
    form: ProfileForm = ProfileForm.LABELLED,
) -> DataFrame:
    """Return ``id`` and ``profile`` for each distinct row with a non-null id (the first column)."""
    return _select_profiles(records.distinct(), attributes, form)


def distinct_profiles(
    records: DataFrame,
    attributes: Attributes = None,
    form: ProfileForm = ProfileForm.LABELLED,
) -> DataFrame:
    """Return the distinct ``id`` and ``profile`` pairs, reading only the columns that the profile needs."""
    return _select_profiles(records, attributes, form).distinct()


def with_tokens(profiles: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Add the ``tokens`` of each ``profile``, preserving order and duplicates."""
    return profiles.withColumn("tokens", content_tokens("profile", stop_words))


def record_tokens(
    records: DataFrame,
    attributes: Attributes,
    stop_words: Collection[str],
    form: ProfileForm = ProfileForm.LABELLED,
) -> DataFrame:
    """Return ``id``, ``profile`` and ``tokens`` for each distinct profile, ready for a similarity join."""
    return with_tokens(distinct_profiles(records, attributes, form), stop_words)


def drop_empty_profiles(profiles: DataFrame) -> DataFrame:
    """Drop profiles with no tokens, since they cannot match anything."""
    return profiles.where("size(tokens) > 0")


def _select_profiles(
    records: DataFrame, attributes: Attributes, form: ProfileForm
) -> DataFrame:
    id_column = records.columns[0]
    text = profile_text(attribute_names(records, attributes), form, id_column)
    return records.select(
        quoted_col(id_column).alias("id"), text.alias("profile")
    ).where("id IS NOT NULL")
