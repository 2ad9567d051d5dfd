"""End-to-end feature pipeline that builds encoded, scaled training sets from raw tickets and the hardware catalog."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.models.clustering import Clusters
from lakewright.operators.aggregates import entropy_by
from lakewright.operators.encoding import CategoryCodes, assert_no_padding_code
from lakewright.operators.profiling import null_report
from lakewright.operators.salting import join_lookup_tables
from lakewright.operators.scaling import Imputer, Standardiser
from lakewright.operators.sequences import augment_sequences
from lakewright.plans.repairs.actions import (
    deduplicate_actions,
    mean_action_vector,
    with_action_vectors,
)
from lakewright.plans.repairs.hardware import sku_bills, get_sku_attributes
from lakewright.plans.repairs.history import device_history, device_state
from lakewright.plans.repairs.precedents import Precedents
from lakewright.plans.repairs.technicians import profile_technicians
from lakewright.plans.repairs.tickets import (
    SPLIT_SHARES,
    TICKET_ORDER,
    merge_repairs,
    split_by_machine,
)
from lakewright.session import map_concurrently, run_concurrently
from lakewright.sources.scans import load_table
from lakewright.storage.filesystem import load_json, save_json
from lakewright.storage.published import PublishedTable
from lakewright.storage.scratch import materialize, scratch_folder
from lakewright.storage.tables import read_folder, write_folder

CATEGORY_INDEX_COLUMNS = {
    "fault_code": "fault_index",
    "sku_id": "sku_index",
    "target_workload": "workload_index",
}
SCALED_COLUMNS = {
    "age_z": "device_age_hours",
    "bom_rows_z": "bom_rows",
    "hours_since_repair_z": "hours_since_repair",
}

_PASSTHROUGH_COLUMNS = (
    "sku_id",
    "cluster_name",
    "technician",
    "ticket_agility",
    "work_end_date",
    "action_embedding",
)


def _add_scaler_inputs(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.col(source) for name, source in SCALED_COLUMNS.items()}
    )


@dataclass(frozen=True)
class FittedFeatures:
    """Feature transformers and lookup tables fitted on the train split."""

    codes: CategoryCodes
    imputer: Imputer
    scaler: Standardiser
    fill_vector: list[float] | None
    sku_entropy: DataFrame
    technicians: DataFrame
    action_clusters: Clusters
    precedents: Precedents

    @staticmethod
    def fit(train: DataFrame, folder: str) -> None:
        spark = train.sparkSession

        def fit_imputer_and_scaler() -> None:
            imputer = Imputer.fit(
                _add_scaler_inputs(train), median=["bom_rows_z"], max_times={"age_z": 1}
            )
            imputer.save(spark, f"{folder}/imputer.json")
            Standardiser.fit(
                imputer.transform(_add_scaler_inputs(train)), list(SCALED_COLUMNS)
            ).save(spark, f"{folder}/scaler.json")

        entropy = entropy_by(train, ["sku_id"], "fault_code").select(
            "sku_id", F.col("entropy").alias("sku_entropy")
        )
        run_concurrently(
            spark,
            fit_imputer_and_scaler,
            lambda: Clusters.fit(deduplicate_actions(train), "action_vector").save(
                spark, f"{folder}/clusters.npz"
            ),
            lambda: Precedents.fit(train, f"{folder}/precedents"),
            lambda: CategoryCodes.fit(
                train, list(CATEGORY_INDEX_COLUMNS), f"{folder}/codes"
            ),
            lambda: save_json(
                spark, f"{folder}/fill_vector.json", mean_action_vector(train)
            ),
            lambda: write_folder(entropy, f"{folder}/sku_entropy"),
            # Drop the technician's mean outcome, which would leak each training row's label.
            lambda: write_folder(
                profile_technicians(train).drop("mean_minutes"), f"{folder}/technicians"
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FittedFeatures":
        return cls(
            codes=CategoryCodes.load(spark, f"{folder}/codes"),
            imputer=Imputer.load(spark, f"{folder}/imputer.json"),
            scaler=Standardiser.load(spark, f"{folder}/scaler.json"),
            fill_vector=load_json(spark, f"{folder}/fill_vector.json"),
            sku_entropy=read_folder(spark, f"{folder}/sku_entropy"),
            technicians=read_folder(spark, f"{folder}/technicians"),
            action_clusters=Clusters.load(spark, f"{folder}/clusters.npz"),
            precedents=Precedents.load(spark, f"{folder}/precedents"),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        lookups = [(self.sku_entropy, ["sku_id"]), (self.technicians, ["technician"])]
        df = join_lookup_tables(
            df.join(self.precedents.of(df), "ticket_id"), lookups, ["ticket_id"]
        )
        df = self.scaler.transform(self.imputer.transform(_add_scaler_inputs(df)))
        df = with_action_vectors(
            self.codes.transform(df, CATEGORY_INDEX_COLUMNS), self.fill_vector
        )
        df = self.action_clusters.assign(df, "action_vector")
        # Imputed vectors carry no information about the repair type, so label them as noise.
        cluster = F.when(F.col("imputed"), self.action_clusters.noise_label).otherwise(
            F.col("cluster_label")
        )
        label = F.when(F.col("minutes") >= 0, F.log1p("minutes"))
        return df.withColumns({"action_cluster": cluster, "label": label}).drop(
            "cluster_label", "is_noise"
        )


def build_training_sets(
    tickets: DataFrame,
    components: DataFrame,
    edges: DataFrame,
    output: str,
    augment: bool = False,
    seed: int = 42,
) -> DataFrame:
    """Write the ``train``, ``valid`` and ``test`` splits as plain Parquet under ``output`` and return them.

    Also writes the fitted ``state``, a ``null_report`` and, if ``augment`` is set, ``augmented`` copies of the
    training sequences. All outputs of a previous run are replaced together, and only if validation passes.
    """
    spark = tickets.sparkSession
    with PublishedTable(spark, output).replacing() as folder:

        def write_sku_features() -> DataFrame:
            skus = get_sku_attributes(components).join(
                sku_bills(components, edges), "sku_id", "left"
            )
            return write_folder(skus, f"{folder}/state/skus")

        def split_repairs() -> DataFrame:
            repairs = materialize(merge_repairs(tickets, _PASSTHROUGH_COLUMNS))
            write_folder(device_state(repairs), f"{folder}/state/machines")
            return split_by_machine(device_history(repairs), seed)

        skus, repairs = run_concurrently(spark, write_sku_features, split_repairs)
        enriched = materialize(
            join_lookup_tables(repairs, [(skus, ["sku_id"])], ["ticket_id"])
        )
        is_train = F.col("split") == "train"
        FittedFeatures.fit(enriched.filter(is_train), f"{folder}/state")
        features = materialize(
            FittedFeatures.load(spark, f"{folder}/state").transform(enriched)
        )
        assert_no_padding_code(features, list(CATEGORY_INDEX_COLUMNS.values()))

        tables = {
            split: features.filter(F.col("split") == split) for split in SPLIT_SHARES
        }
        tables["null_report"] = null_report(features, "split")
        if augment:
            tables["augmented"] = augment_sequences(
                tables["train"], "node_id", TICKET_ORDER, "minutes"
            )
        map_concurrently(
            spark, lambda name: write_folder(tables[name], f"{folder}/{name}"), tables
        )
    return spark.read.schema(features.schema).parquet(
        *(f"{output}/{split}" for split in SPLIT_SHARES)
    )


def transform_new_tickets(
    tickets: DataFrame, training_dir: str, continue_history: bool = True
) -> DataFrame:
    """Compute features for new tickets using the state :func:`build_training_sets` saved in ``training_dir``."""
    spark = tickets.sparkSession
    state_dir = f"{training_dir}/state"
    previous_state = (
        read_folder(spark, f"{state_dir}/machines") if continue_history else None
    )
    repairs = device_history(
        materialize(merge_repairs(tickets, _PASSTHROUGH_COLUMNS)), previous_state
    )
    enriched = join_lookup_tables(
        repairs, [(read_folder(spark, f"{state_dir}/skus"), ["sku_id"])], ["ticket_id"]
    )
    return FittedFeatures.load(spark, state_dir).transform(materialize(enriched))


def repair_training_sets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the train, validation and test sets for a repair recommender, and return their main columns."""
    tables = [
        load_table(spark, data_dir, name)
        for name in ("repair_tickets", "components", "bom_edges")
    ]
    return build_training_sets(
        *tables, output or scratch_folder(spark, "training-sets")
    ).select(
        "ticket_id",
        "node_id",
        "split",
        "repair_number",
        "label",
        "fault_index",
        "sku_index",
        "sku_entropy",
        "age_z",
        "bom_rows_z",
    )
