"""Column functions composed of Spark built-ins, so all row processing stays in the JVM."""

from pyspark.sql import Column

ColumnOrName = Column | str
