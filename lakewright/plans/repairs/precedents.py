"""Features derived from training repairs: most frequent action, technician repair duration and node familiarity."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.columns import all_not_null
from lakewright.operators.quantiles import join_with_median_default
from lakewright.operators.reshape import union_all
from lakewright.operators.running import running_mean_before, running_mode_before
from lakewright.plans.repairs.tickets import TICKET_ORDER
from lakewright.session import run_concurrently
from lakewright.storage.tables import read_folder, write_folder

_SKU_FAULT_KEYS = ("sku_id", "fault_code")
_TECHNICIAN_NODE_KEYS = ("technician", "node_id")


@dataclass(frozen=True)
class Precedents:
    """Repair history from the training set. Running features use only strictly earlier repairs to prevent leakage."""

    repairs: DataFrame

    @staticmethod
    def fit(train: DataFrame, folder: str) -> None:
        write_folder(
            train.select(
                *TICKET_ORDER,
                *_SKU_FAULT_KEYS,
                *_TECHNICIAN_NODE_KEYS,
                "repair_actions",
                "ticket_agility"
            ),
            folder,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Precedents":
        return cls(read_folder(spark, folder))

    def _before(
        self,
        df: DataFrame,
        feature_fn: Callable[..., DataFrame],
        keys: Sequence[str],
        value_col: str,
    ) -> DataFrame:
        """Compute a running feature for ``df`` by unioning it, without its own values, with the training repairs."""
        train_df = self.repairs.filter(all_not_null(*keys)).select(
            *keys, *TICKET_ORDER, value_col, F.lit(True).alias("_known")
        )
        query_df = df.select(*keys, *TICKET_ORDER, F.lit(False).alias("_known"))
        combined_df = union_all([query_df, train_df], allow_missing=True)
        return feature_fn(
            combined_df, keys, [*TICKET_ORDER, "_known"], value_col
        ).filter(~F.col("_known"))

    def of(self, df: DataFrame) -> DataFrame:
        """Return ``usual_actions``, ``times_used``, ``technician_mean_before`` and ``repairs_on_node`` per ticket.

        ``repairs_on_node`` counts training repairs per technician-machine pair; unseen pairs get the median count.
        """
        pair_counts = (
            self.repairs.filter(all_not_null(*_TECHNICIAN_NODE_KEYS))
            .groupBy(*_TECHNICIAN_NODE_KEYS)
            .agg(F.count("*").alias("repairs_on_node"))
        )
        action_modes, mean_durations, node_familiarity = run_concurrently(
            df.sparkSession,
            lambda: self._before(
                df, running_mode_before, _SKU_FAULT_KEYS, "repair_actions"
            ),
            lambda: self._before(
                df, running_mean_before, ["technician"], "ticket_agility"
            ),
            lambda: join_with_median_default(
                df.select("ticket_id", *_TECHNICIAN_NODE_KEYS),
                pair_counts,
                _TECHNICIAN_NODE_KEYS,
                "repairs_on_node",
            ),
        )
        return (
            action_modes.select(
                "ticket_id", F.col("usual_value").alias("usual_actions"), "times_used"
            )
            .join(
                mean_durations.select(
                    "ticket_id", F.col("mean_before").alias("technician_mean_before")
                ),
                "ticket_id",
            )
            .join(node_familiarity.select("ticket_id", "repairs_on_node"), "ticket_id")
        )
