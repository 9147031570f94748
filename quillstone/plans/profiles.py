"""Table profiling jobs over the shared order-line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.cleaning import downcast_types
from ..sources.tables import read_table

LINEITEM_TYPE_DOWNCAST_SQL = """WITH s AS (SELECT count(*) AS n,
  min(l_orderkey) AS lo1, max(l_orderkey) AS hi1, min(l_partkey) AS lo2, max(l_partkey) AS hi2,
  min(l_suppkey) AS lo3, max(l_suppkey) AS hi3, min(l_linenumber) AS lo4, max(l_linenumber) AS hi4,
  count(DISTINCT l_returnflag) AS d1, count(DISTINCT l_linestatus) AS d2 FROM lineitem),
ints AS (SELECT * FROM (VALUES ('l_orderkey', 'bigint', 1), ('l_partkey', 'bigint', 2), ('l_suppkey', 'bigint', 3),
                             ('l_linenumber', 'int', 4)) t(column_name, data_type, i))
SELECT column_name, data_type,
  CASE WHEN lo > -128 AND hi < 127 THEN 'tinyint' WHEN lo > -32768 AND hi < 32767 THEN 'smallint'
       WHEN lo > -2147483648 AND hi < 2147483647 THEN 'int' ELSE 'bigint' END AS suggested_type, false AS is_category
FROM (SELECT column_name, data_type, CASE i WHEN 1 THEN lo1 WHEN 2 THEN lo2 WHEN 3 THEN lo3 ELSE lo4 END AS lo,
             CASE i WHEN 1 THEN hi1 WHEN 2 THEN hi2 WHEN 3 THEN hi3 ELSE hi4 END AS hi FROM ints, s)
UNION ALL SELECT c, 'double', 'float', false FROM (VALUES ('l_quantity'), ('l_extendedprice'), ('l_discount'), ('l_tax')) t(c)
UNION ALL SELECT 'l_returnflag', 'string', CASE WHEN d1 < 0.5 * n THEN 'category' ELSE 'string' END, d1 < 0.5 * n FROM s
UNION ALL SELECT 'l_linestatus', 'string', CASE WHEN d2 < 0.5 * n THEN 'category' ELSE 'string' END, d2 < 0.5 * n FROM s"""


def lineitem_type_downcast(spark: SparkSession, root: str) -> DataFrame:
    """Narrowest numeric type per order-line column and the string columns that are
    categories, from one aggregate over the table (for storage planning)."""
    cols = ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_quantity", "l_extendedprice",
            "l_discount", "l_tax", "l_returnflag", "l_linestatus"]
    return downcast_types(read_table(spark, root, "lineitem", cols))
