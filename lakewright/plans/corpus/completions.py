"""Run language model inference on ticket prompts and score predictions against the reference answers."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.columns import all_not_null, fill_null
from lakewright.functions.json_text import parse_json_array
from lakewright.functions.prompts import (
    INSTRUCT_MARKERS,
    TAG_MARKERS,
    AnswerMarkers,
    ChatStyle,
)
from lakewright.functions.scores import exact_match, shared_items
from lakewright.models.inference import Model, batch_infer
from lakewright.models.phrase_model import PhraseModel
from lakewright.operators.joins import lookup
from lakewright.operators.metrics import rouge1
from lakewright.operators.partitioning import repartition_by_hash
from lakewright.plans.corpus.ticket_notes import (
    ACCURACY,
    ANSWER_HEADINGS,
    PREDICTION,
    TOP_SCORE,
    load_revisions,
    resolved_notes,
    build_ticket_prompts,
    top_scored_pairs,
)
from lakewright.storage.filesystem import save_json
from lakewright.storage.published import publish
from lakewright.storage.scratch import materialize, scratch_folder
from lakewright.storage.tables import VersionedFolder, write_folder


def _canonicalise_json(json_text: str) -> Column:
    """Canonicalise a JSON array of flat objects, ignoring whitespace and key order. Return null for other text."""
    objects = parse_json_array(json_text, "map<string,string>")
    return F.transform(objects, lambda fields: F.sort_array(F.map_entries(fields)))


def predict_baseline_answers(revisions: DataFrame) -> DataFrame:
    """Predict answers for both tasks using a phrase table fitted on the top-scored notes.

    ``used_in_fitting`` flags tickets with such notes; their results do not reflect performance on unseen tickets.
    """
    model = PhraseModel.fit(top_scored_pairs(revisions), "notes", "answer")
    predictions = model.describe(
        materialize(resolved_notes(revisions)), "ticket_id", "notes", "described"
    )
    is_match = (
        fill_null(
            _canonicalise_json("described") == _canonicalise_json("answer"), False
        )
        .cast("int")
        .cast("string")
    )
    tasks = F.explode(
        F.create_map(F.lit(PREDICTION), "described", F.lit(ACCURACY), is_match)
    ).alias("task", "prediction")
    top_scored = revisions.filter(F.col("review_score") == TOP_SCORE)
    train_tickets = top_scored.select(
        "ticket_id", F.lit(True).alias("used_in_fitting")
    ).distinct()
    return lookup(
        predictions, train_tickets, ["ticket_id"], {"used_in_fitting": False}
    ).select("*", tasks)


def generate_answers(
    prompts: DataFrame,
    load_model: Callable[[], Model],
    batch_size: int = 256,
    style: ChatStyle = ChatStyle(),
) -> DataFrame:
    """Generate a ``prediction`` for each ``prompt``, stripping any echoed prompt or answer heading."""
    markers = AnswerMarkers(
        style.openers["assistant"],
        style.closer.strip(),
        tuple(ANSWER_HEADINGS.values()),
    )
    generated = batch_infer(
        prompts, load_model, ["prompt"], "prediction", "string", batch_size
    )
    return generated.withColumn("prediction", markers.answer("prediction"))


def ticket_json_generation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_model: Callable[[], Model] | None = None,
) -> DataFrame:
    """Write and return the JSON predicted from each resolved ticket's notes, and a verdict on the reference JSON.

    Pass ``load_model`` to run a fine-tuned language model on the prompts. Otherwise,
    :func:`predict_baseline_answers` provides the baseline to compare such a model against. The ``model``
    column records which was used. Notes and reference answers are not truncated.
    """
    revisions = load_revisions(spark, data_dir)
    if load_model is None:
        answers = predict_baseline_answers(revisions).withColumn(
            "model", F.lit("phrase_baseline")
        )
    else:
        prompts = repartition_by_hash(
            build_ticket_prompts(revisions, answer_characters=None),
            ["ticket_id", "task"],
        )
        metadata = {
            "model": F.lit("language_model"),
            "used_in_fitting": F.lit(None).cast("boolean"),
        }
        answers = generate_answers(prompts, load_model).withColumns(metadata)
    columns = [
        "ticket_id",
        "task",
        "rev",
        "notes",
        "answer",
        "prediction",
        "model",
        "used_in_fitting",
    ]
    return publish(
        answers.select(*columns), output or scratch_folder(spark, "predictions")
    )


def extract_model_answers(revisions: DataFrame) -> DataFrame:
    """Deduplicate revisions with model output and a reference answer, and extract the model's answer as ``y_pred``."""
    scorable = revisions.filter(all_not_null("model_output", "resolutions_json"))
    deduplicated = scorable.select(
        "ticket_id", "rev", "prompt_style", "model_output", "resolutions_json"
    ).distinct()
    is_instruct = F.col("prompt_style") == "instruct"
    answer = F.when(is_instruct, INSTRUCT_MARKERS.answer("model_output")).otherwise(
        TAG_MARKERS.answer("model_output")
    )
    return deduplicated.withColumn("y_pred", answer).drop("model_output")


def completion_rouge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    experiment: str = "baseline",
) -> DataFrame:
    """Compute ROUGE-1 precision and recall for each model answer. Save the scores and their means per experiment."""
    score_columns = ["rouge_precision", "rouge_recall"]
    scored = rouge1(
        extract_model_answers(load_revisions(spark, data_dir)),
        "y_pred",
        "resolutions_json",
    )
    with VersionedFolder(
        spark, f"{output or scratch_folder(spark, 'rouge')}/{experiment}"
    ).new_version() as folder:
        results = write_folder(
            scored.withColumn("experiment", F.lit(experiment)), f"{folder}/scores"
        )
        save_json(
            spark,
            f"{folder}/means.json",
            results.agg(*[F.avg(name).alias(name) for name in score_columns])
            .first()
            .asDict(),
        )
    return results.select("ticket_id", "rev", "y_pred", *score_columns)


def completion_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prompt styles by counting exact matches and items shared with the reference answers."""
    return (
        extract_model_answers(load_revisions(spark, data_dir))
        .groupBy("prompt_style")
        .agg(
            F.count("*").alias("examples"),
            F.count_if(exact_match("y_pred", "resolutions_json")).alias(
                "exact_matches"
            ),
            F.sum(shared_items("y_pred", "resolutions_json")).alias("shared_items"),
        )
    )
