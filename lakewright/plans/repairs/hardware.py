"""Hardware catalog jobs: map servers to SKUs and explode their bills of materials (BOMs)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.text import extract_code
from lakewright.operators.aggregates import first_per_key, latest_per_key
from lakewright.operators.hierarchy import (
    HierarchyExpansion,
    expand_hierarchy,
    hierarchy_rollup,
)
from lakewright.operators.joins import anti_join, join_on, lookup, semi_join
from lakewright.operators.profiling import replace_sentinels_with_null
from lakewright.operators.reshape import filter_rows
from lakewright.sources.scans import load_table
from lakewright.storage.published import publish
from lakewright.storage.scratch import scratch_folder

SKU_PATTERN = "SKU-[0-9]{6}"
SERVER_ATTRIBUTES = ("business_group", "target_workload", "air_flow", "weight_kg")


def get_current_servers(components: DataFrame) -> DataFrame:
    """Return each current server's ``component_id``, attributes and ``sku_id`` (its alias, or parsed from its name)."""
    servers = filter_rows(components, equals={"item_class": "Server", "is_current": 1})
    sku = extract_code("component_name", SKU_PATTERN, known="sku_alias")
    return replace_sentinels_with_null(servers, SERVER_ATTRIBUTES).select(
        "component_id", sku.alias("sku_id"), *SERVER_ATTRIBUTES
    )


def get_sku_attributes(components: DataFrame) -> DataFrame:
    """Return one row of attributes per SKU, taken from the server with the lowest ``component_id``."""
    return first_per_key(
        get_current_servers(components), ["sku_id"], ["component_id"]
    ).drop("component_id")


def _explode_bom(servers: DataFrame, edges: DataFrame) -> HierarchyExpansion:
    return expand_hierarchy(
        servers, edges, root="component_id", parent="source_id", child="related_id"
    )


def _build_cycle_report(expansion: HierarchyExpansion) -> DataFrame:
    return expansion.cycle_edges.groupBy("edge_id", "source_id", "related_id").agg(
        F.count("*").alias("paths_cut")
    )


def sku_bills(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Aggregate BOM row count, quantities, depth and maximum ``blades`` per rack for each SKU.

    Servers without a BOM are excluded.
    """
    servers = get_current_servers(components).select("component_id", "sku_id").dropna()
    paths = _explode_bom(
        servers, edges.select("source_id", "related_id", "quantity", "substitutes")
    ).paths
    bom_rollup = hierarchy_rollup(
        paths,
        ["sku_id"],
        {"bom_quantity": "quantity", "bom_substitutes": "substitutes"},
    )
    servers_with_bom = (
        paths.filter(F.col("level") == 1).select(*servers.columns).distinct()
    )
    rack_edges = join_on(
        edges.withColumnRenamed("related_id", "component_id"),
        servers_with_bom,
        ["component_id"],
    )
    max_blades = rack_edges.groupBy("sku_id").agg(F.max("quantity").alias("blades"))
    return lookup(
        bom_rollup.withColumnRenamed("paths", "bom_rows"), max_blades, ["sku_id"]
    )


def _explode_catalog(spark: SparkSession, data_dir: str) -> HierarchyExpansion:
    servers = get_current_servers(load_table(spark, data_dir, "components")).select(
        "component_id"
    )
    return _explode_bom(servers, load_table(spark, data_dir, "bom_edges"))


def server_sku_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current servers whose SKU appears in a repair ticket, with their attributes."""
    servers = get_current_servers(load_table(spark, data_dir, "components"))
    return semi_join(servers, load_table(spark, data_dir, "repair_tickets"), ["sku_id"])


def machines_never_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of each machine with no tickets, as a control group for reliability analysis."""
    snapshots = load_table(spark, data_dir, "node_snapshots")
    latest_snapshots = latest_per_key(
        snapshots, ["node_id"], ["snapshot_ts", "snapshot_id"]
    )
    never_repaired = anti_join(
        latest_snapshots, load_table(spark, data_dir, "repair_tickets"), ["node_id"]
    )
    return never_repaired.select(
        "node_id", "sku_id", "lifecycle", F.col("snapshot_ts").alias("last_seen")
    )


def bom_explosion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Explode each current server's BOM into one row per path. Edges that close a cycle are written to ``output``."""
    expansion = _explode_catalog(spark, data_dir)
    publish(
        _build_cycle_report(expansion), output or scratch_folder(spark, "bom-cycles")
    )
    renames = {
        "component_id": "root_id",
        "source_id": "parent_id",
        "related_id": "child_id",
        "level": "bom_level",
    }
    paths = expansion.paths.withColumnsRenamed(renames)
    return paths.select(
        "root_id",
        "edge_id",
        "parent_id",
        "child_id",
        "bom_level",
        "quantity",
        "substitutes",
        "sort_order",
    )


def bom_cycle_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the BOM edges that close a cycle and the number of paths each truncates, for catalog owners to fix."""
    return _build_cycle_report(_explode_catalog(spark, data_dir))


def bom_sku_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a summary of each SKU's BOM as a measure of repair complexity."""
    bom_rollup = sku_bills(
        load_table(spark, data_dir, "components"),
        load_table(spark, data_dir, "bom_edges"),
    )
    return publish(bom_rollup, output or scratch_folder(spark, "sku-bills"))
