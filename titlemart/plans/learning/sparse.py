"""Collision-free sparse multi-hot encoding that avoids collecting terms to the driver."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    collect_set,
    explode,
    from_json,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from titlemart.functions.base import alias_columns, coalesce_empty_array
from titlemart.operators.joins import lookup_join
from titlemart.operators.ranking import running_sum
from titlemart.storage.scratch import materialize

TERM_BUCKETS = 4096


class Vocabulary:
    """A zero-based index of an array column's distinct terms, determined only by the terms."""

    def __init__(self, rows: DataFrame, column: str):
        terms = rows.select(explode(column).alias("term")).distinct()
        bucketed = terms.withColumns(
            {"lane": pmod(xxhash64("term"), TERM_BUCKETS), "one": lit(1)}
        )
        indexed = running_sum(bucketed, [], "lane", "term", "one")
        self.column = column
        self.terms = materialize(
            indexed.selectExpr("term", "int(sum_before) coordinate"), "terms"
        )
        self.size = max(self.terms.count(), 1)

    def with_vector(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a multi-hot vector column, ignoring out-of-vocabulary terms."""
        hashed = rows.withColumn("_list", unhex(sha2(to_json(self.column), 256)))
        term_lists = hashed.select("_list", self.column).distinct()
        known_terms = lookup_join(
            term_lists.select("_list", explode(self.column).alias("term")),
            self.terms,
            "term",
        )
        index_lists = known_terms.groupBy("_list").agg(
            sort_array(collect_set("coordinate")).alias(output_col)
        )

        indices = coalesce_empty_array(output_col)
        ones = array_repeat(lit(1.0), size(indices))
        # Spark has no SQL function to construct a sparse vector, but it can parse one from JSON.
        vector_struct = struct(
            *alias_columns(
                type=lit(0), size=lit(self.size), indices=indices, values=ones
            )
        )
        json_schema = StructType([StructField("vector", VectorUDT())])
        vector = from_json(to_json(struct(vector_struct.alias("vector"))), json_schema)[
            "vector"
        ]
        return (
            lookup_join(hashed, index_lists, "_list", "left")
            .withColumn(output_col, vector)
            .drop("_list")
        )
