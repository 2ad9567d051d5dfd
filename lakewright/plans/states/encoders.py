"""Train machine and spell embeddings from state sequences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.text import array_to_text
from lakewright.functions.vectors import l2_normalise
from lakewright.models import sequence_encoder as network
from lakewright.models.training import (
    Trainer,
    Weights,
    split_into_hash_batches,
    mean_loss,
)
from lakewright.operators.aggregates import collapse_rare
from lakewright.operators.encoding import CategoryCodes
from lakewright.operators.sampling import curriculum_sample
from lakewright.operators.sequences import collect_sequences
from lakewright.operators.vectors import vector_mean
from lakewright.plans.states.records import RARE_FAULT_SHARE, load_states
from lakewright.plans.states.sequences import STATE_CODE_COLUMNS, encode_state_steps
from lakewright.plans.states.spells import (
    SPELL_KEY,
    join_member_records,
    extract_offender_prefixes,
    select_spell_records,
)
from lakewright.session import run_concurrently
from lakewright.sources.scans import load_table
from lakewright.storage.filesystem import save_arrays, save_json
from lakewright.storage.scratch import materialize, scratch_folder, stage
from lakewright.storage.tables import VersionedFolder, write_folder

SPELL_FIELDS = (
    "from_state",
    "to_state",
    "fault_code",
    "repeat_offender",
    "sku_id",
    "cluster_type",
    "duration_class",
)


def _save_model(
    spark: SparkSession, folder: str, weights: Weights, report: dict
) -> None:
    save_arrays(spark, f"{folder}/weights.npz", weights)
    save_json(spark, f"{folder}/report.json", report)


def init_weights(
    codes: CategoryCodes, seed: int, num_decoded_fields: int = 0
) -> Weights:
    """Initialise random weights with one embedding row per category code."""
    return network.initial_weights(
        [size for size, _ in codes.embedding_shapes().values()],
        seed,
        num_decoded_fields,
    )


def embed_machines(
    states: DataFrame, folder: str, epochs: int = 4, batches: int = 5, seed: int = 42
) -> DataFrame:
    """Train an autoencoder on the state log, save it in ``folder``, and return each machine's ``embedding``.

    The inputs are each record's states, SKU, cluster type and fault list. Training runs for
    ``epochs * batches`` steps on truncated sequences; embeddings use each machine's full history.
    """
    spark = states.sparkSession
    code_columns = STATE_CODE_COLUMNS | {"fault_list": "fault_list_code"}
    records = states.withColumn("fault_list", array_to_text("repeated_fault_codes"))
    records = collapse_rare(records, "fault_list", RARE_FAULT_SHARE)
    encoded, codes, max_length = encode_state_steps(
        records, f"{folder}/codes", code_columns, seed=seed
    )
    steps = materialize(
        encoded.withColumn("codes", F.array(*code_columns.values())).drop(
            "record_id", *code_columns.values()
        )
    )

    prefixes = collect_sequences(
        steps.filter(F.col("step") <= max_length),
        ["node_id", "split"],
        ["step"],
        {"steps": "codes"},
    )
    is_train = F.col("split") == "train"
    trainer = Trainer(
        init_weights(codes, seed, len(STATE_CODE_COLUMNS)), network.reconstruction_loss
    )
    train_batches = split_into_hash_batches(
        prefixes.filter(is_train), ["node_id"], batches, seed
    )
    losses = [trainer.epoch(train_batches) for _ in range(epochs)]

    step_embeddings = steps.withColumn(
        "embedding", network.step_vector("codes", F.col("step") - 1, trainer.weights)
    )
    embeddings = vector_mean(
        step_embeddings,
        ["node_id", "split", "sequence_length"],
        "embedding",
        network.WIDTH,
    ).select(
        "node_id",
        "split",
        F.col("sequence_length").cast("int"),
        F.col("embedding").cast("array<float>"),
    )
    test_loss, saved_embeddings = run_concurrently(
        spark,
        lambda: mean_loss(
            prefixes.filter(~is_train), trainer.weights, network.reconstruction_loss
        ),
        lambda: write_folder(embeddings, f"{folder}/vectors"),
    )
    _save_model(
        spark,
        folder,
        trainer.weights,
        {"train_losses": losses, "held_out_loss": test_loss},
    )
    return saved_embeddings


def state_sequence_autoencoder(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    epochs: int = 4,
    batches: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Embed each machine's state sequence with an autoencoder, to find machines with similar histories.

    The weights are saved with the per-epoch training loss and the loss on held-out machines.
    """
    with VersionedFolder(
        spark, output or scratch_folder(spark, "autoencoder")
    ).new_version() as folder:
        return embed_machines(
            load_states(spark, data_dir), folder, epochs, batches, seed
        )


def encode_records(
    states: DataFrame, folder: str | None = None
) -> tuple[DataFrame, CategoryCodes]:
    """Encode ``SPELL_FIELDS`` as a ``tokens`` array, and return the records and the codes saved in ``folder``."""
    records = states.withColumn(
        "duration_class", F.floor(F.log2(F.greatest("duration_minutes", F.lit(1))))
    )
    codes = CategoryCodes.fit(records, SPELL_FIELDS, folder)
    code_columns = {name: f"_{name}" for name in SPELL_FIELDS}
    return (
        codes.transform(records, code_columns).withColumn(
            "tokens", F.array(*code_columns.values())
        ),
        codes,
    )


def tokenise_pairs(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Collect token sequences into ``members`` for each pair with a non-empty query, positive and negative."""
    members = join_member_records(
        pairs, select_spell_records(records, "tokens")
    ).filter(F.size("records") > 0)
    sequence_columns = {"kinds": "kind", "members": F.col("records.tokens")}
    examples = collect_sequences(
        members, ["pair_id", "test_split"], ["member_number"], sequence_columns
    )
    is_complete = (F.col("kinds")[0] == "query") & (F.size("members") > 2)
    return examples.filter(is_complete).select("pair_id", "test_split", "members")


def embed_spells(
    pairs: DataFrame,
    states: DataFrame,
    folder: str,
    epochs: int = 5,
    batches: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Train an encoder on the pairs, save it in ``folder``, and return embeddings of the repeat offender prefixes."""
    spark = states.sparkSession
    is_train = F.col("test_split") == "train"
    records, codes = encode_records(states, f"{folder}/codes")
    records = stage(
        select_spell_records(records, "repeat_offender", "fault_code", "tokens"),
        "records",
    )
    examples, samples = run_concurrently(
        spark,
        lambda: stage(tokenise_pairs(pairs, records), "examples"),
        lambda: curriculum_sample(
            pairs.filter(is_train), "curriculum", "pair_id", epochs, seed
        ),
    )
    train_batches = split_into_hash_batches(
        samples.join(examples, "pair_id"),
        ["epoch", "curriculum", "draw_number"],
        batches,
        seed,
    )
    trainer = Trainer(init_weights(codes, seed), network.contrastive_loss)
    losses = [
        trainer.epoch(
            batch.filter(F.col("epoch") == epoch).select("members")
            for batch in train_batches
        )
        for epoch in range(1, epochs + 1)
    ]

    embedding = network.sequence_vector(F.col("records.tokens"), trainer.weights)
    embeddings = (
        extract_offender_prefixes(records)
        .withColumn("embedding", embedding)
        .select(
            *SPELL_KEY,
            "stage",
            "sequence_length",
            F.element_at("records", -1)["fault_code"].alias("fault_code"),
            l2_normalise("embedding").cast("array<float>").alias("embedding"),
        )
    )
    test_loss, saved_embeddings = run_concurrently(
        spark,
        lambda: mean_loss(
            examples.filter(~is_train), trainer.weights, network.contrastive_loss
        ),
        lambda: write_folder(embeddings, f"{folder}/vectors"),
    )
    _save_model(
        spark,
        folder,
        trainer.weights,
        {"train_losses": losses, "held_out_loss": test_loss},
    )
    return saved_embeddings


def contrastive_spell_encoder(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    epochs: int = 5,
    batches: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Return L2-normalised embeddings of repeat offender prefixes, to match ongoing spells against known bad ones.

    The encoder learns to embed a spell close to its own continuation and far from other spells,
    on pairs that get harder with each epoch. It is saved with its training and held-out losses.
    """
    pairs = load_table(spark, data_dir, "contrastive_pairs")
    states = load_states(spark, data_dir)
    with VersionedFolder(
        spark, output or scratch_folder(spark, "spell-encoder")
    ).new_version() as folder:
        return embed_spells(pairs, states, folder, epochs, batches, seed)
