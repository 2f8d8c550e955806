"""The schema of the ``model_records`` log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from rillwork.sources.keyed_json import decode_fields

LOG = "model_records"

SCHEMA = (
    "name string, int_field int, double_field double, boolean_field boolean, my_enum_field string, "
    "string_list array<string>, string_integer_map map<string,int>, "
    "nested struct<nested_text:string,nested_int:int>"
)

# Allowed values of ``my_enum_field``. Any other value is read as null.
ENUM_CONSTANTS = ("ONE", "TWO", "THREE")

# Fallback record key or grouping key for records without a name.
UNKNOWN = "UNKNOWN"


def nullify_unknown_enum(models: DataFrame) -> DataFrame:
    """Set ``my_enum_field`` to null where its value is not in ``ENUM_CONSTANTS``."""
    enum_col = col("my_enum_field")
    return models.withColumn(
        "my_enum_field", when(enum_col.isin(*ENUM_CONSTANTS), enum_col)
    )


def read_published(records: DataFrame, *fields: str) -> DataFrame:
    """Decode only the given ``fields`` from records that a job has already validated and published."""
    schema = StructType.fromDDL(SCHEMA)
    return decode_fields(
        records,
        ", ".join(f"{name} {schema[name].dataType.simpleString()}" for name in fields),
    )


def decode_models(records: DataFrame) -> DataFrame:
    """Decode payloads into columns, dropping tombstones and records that don't match the schema."""
    return nullify_unknown_enum(decode_fields(records, SCHEMA))
