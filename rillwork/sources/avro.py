"""Read and write Avro files with an explicit record schema."""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from rillwork.operators.errors import missing_value_reason
from rillwork.sources.tables import Layout

# The class name works with the jars that PySpark ships; the short name "avro" needs the spark-avro package.
_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


@dataclass(frozen=True)
class AvroRecord:
    """A flat Avro record type. ``fields`` maps field names to non-nullable primitive Avro types."""

    name: str
    fields: Mapping[str, str]

    @property
    def schema_json(self) -> str:
        fields = [
            {"name": name, "type": avro_type} for name, avro_type in self.fields.items()
        ]
        return json.dumps(
            {
                "type": "record",
                "name": self.name,
                "namespace": "rillwork",
                "fields": fields,
            }
        )

    @property
    def layout(self) -> Layout:
        """The table layout for Avro files with this schema."""
        return Layout(file_format=_FORMAT, options={"avroSchema": self.schema_json})

    def violation(self) -> Column:
        """Return the reason a row violates the schema, such as ``missing_score``, or null if it is valid."""
        return missing_value_reason(*self.fields)

    def project(self, df: DataFrame) -> DataFrame:
        """Select the schema's columns in schema order."""
        return df.select(*self.fields)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read Avro files from any producer using this schema. Extra fields in the files are ignored."""
        return spark.read.format(_FORMAT).options(**self.layout.options).load(path)
