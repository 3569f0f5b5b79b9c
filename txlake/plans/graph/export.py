"""Export canonical customers, products and transactions as vertex and edge tables for a graph store."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from txlake.errors import require_equal
from txlake.functions.money import apply_sign, total
from txlake.plans.integration.store import TransactionStore
from txlake.sources.parquet import StagedWrite
from txlake.sources.tallies import IncrementalSumTable
from txlake.workspace import run_in_parallel, materialize


def _vertex_id(vertex_type: str, key: Column) -> Column:
    """Build a vertex ID such as ``customer:7``, or null if ``key`` is null."""
    return concat(lit(f"{vertex_type}:"), key.cast("string"))


def _ends(silver: DataFrame, *extra_columns: str) -> DataFrame:
    return silver.select(
        _vertex_id("customer", col("global_customer_id")).alias("customer"),
        _vertex_id("product", col("product_id")).alias("product"),
        _vertex_id("transaction", col("global_transaction_id")).alias("transaction"),
        col("amount").cast("decimal(38,2)").alias("amount"),
        *extra_columns,
    )


def _build_vertices(endpoints: DataFrame) -> DataFrame:
    vertices = endpoints.unpivot([], ["customer", "product"], "vertex_type", "id")
    return vertices.select("id", "vertex_type").dropna().distinct()


def _build_purchase_edges(endpoints: DataFrame) -> DataFrame:
    return (
        endpoints.dropna(subset=["customer", "product"])
        .groupBy(col("customer").alias("src"), col("product").alias("dst"))
        .agg(count("*").alias("weight"), total("amount").alias("amount"))
        .select(lit("bought").alias("edge_type"), "*")
    )


@dataclass(frozen=True)
class GraphTables:
    """Vertices with an ``id`` and a ``vertex_type``, and typed edges with a weight and an amount."""

    vertices: DataFrame
    edges: DataFrame

    @classmethod
    def of_purchases(cls, silver: DataFrame) -> GraphTables:
        """Build the customer-product graph, with one ``bought`` edge for each pair that has transactions."""
        endpoints = _ends(silver)
        return cls(_build_vertices(endpoints), _build_purchase_edges(endpoints))

    @classmethod
    def of_transactions(cls, silver: DataFrame) -> GraphTables:
        """Build the ``of_purchases`` graph plus a vertex for each transaction, linked to its customer and product."""
        endpoints = materialize(_ends(silver), "graph-ends")

        def make_edge(edge_type: str, src: str, dst: str) -> Column:
            return struct(
                lit(edge_type).alias("edge_type"),
                col(src).alias("src"),
                col(dst).alias("dst"),
            )

        edge_structs = array(
            make_edge("made", "customer", "transaction"),
            make_edge("of_product", "transaction", "product"),
        )
        weight = lit(1).cast("long").alias("weight")
        transaction_edges = endpoints.select(
            inline(edge_structs), weight, "amount"
        ).dropna(subset=["src", "dst"])
        transaction_vertices = endpoints.select(
            col("transaction").alias("id"), lit("transaction").alias("vertex_type")
        )
        return cls(
            _build_vertices(endpoints).unionByName(transaction_vertices),
            transaction_edges.unionByName(_build_purchase_edges(endpoints)),
        )

    def store(self, folder: str) -> GraphTables:
        """Stage both tables and commit them only if the staged data passes validation."""
        staged_writes = run_in_parallel(
            self.edges.sparkSession,
            lambda: StagedWrite.write(self.vertices, f"{folder}/vertices"),
            lambda: StagedWrite.write(self.edges, f"{folder}/edges"),
        )
        GraphTables(*(staged.rows for staged in staged_writes)).check()
        return GraphTables(*(staged.commit() for staged in staged_writes))

    def check(self) -> None:
        """Raise if vertex IDs are not unique or an edge references a missing vertex."""
        endpoints = self.edges.select(explode(array("src", "dst")), lit(0))
        grouped_by_id = (
            self.vertices.select("id", lit(1).alias("vertices"))
            .union(endpoints)
            .groupBy("id")
        )
        invalid_ids = grouped_by_id.agg(F.sum("vertices").alias("vertices")).where(
            col("vertices") != 1
        )
        require_equal("Ids with no vertex or several", 0, invalid_ids.count())


class StoredGraph:
    """The ``GraphTables.of_purchases`` graph of a transaction store, maintained incrementally from its changes."""

    def __init__(self, spark: SparkSession, folder: str):
        self._vertices = IncrementalSumTable(
            spark, f"{folder}/vertices", ["id", "vertex_type"]
        )
        self._edges = IncrementalSumTable(spark, f"{folder}/edges", ["src", "dst"])

    def read(self) -> GraphTables:
        amount = when(col("amounts") > 0, col("amount")).alias("amount")
        edges = self._edges.read().select(
            lit("bought").alias("edge_type"), "src", "dst", "weight", amount
        )
        return GraphTables(self._vertices.read().drop("sign"), edges)

    def catch_up(self, store: TransactionStore) -> None:
        """Apply the store's pending batches. A vertex is removed once no transaction references it."""
        for batch_id in store.batches_after(self._edges.batches):
            endpoints = _ends(store.signed_rows(batch_id), "sign")
            endpoint_cols = ["customer", "product"]
            self._vertices.add(
                endpoints.unpivot("sign", endpoint_cols, "vertex_type", "id").dropna(),
                batch_id,
            )
            amount_count_delta = when(isnotnull("amount"), col("sign"))
            edge_deltas = endpoints.dropna(subset=endpoint_cols).select(
                *endpoint_cols, "sign", amount_count_delta, apply_sign("amount")
            )
            self._edges.add(
                edge_deltas.toDF("src", "dst", "weight", "amounts", "amount"), batch_id
            )
