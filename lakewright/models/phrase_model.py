"""A baseline that converts notes to JSON using a phrase lookup table rather than a language model."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.json_text import parse_json_array
from lakewright.functions.text import ascii_words
from lakewright.operators.aggregates import first_per_key
from lakewright.operators.joins import join_on, lookup
from lakewright.operators.salting import salted_lookup
from lakewright.storage.scratch import materialize, stage

_PARSE_STATE_TYPE = (
    "struct<free: int, objects: array<array<struct<key: string, value: string>>>>"
)


def _bigrams(words: Column) -> Column:
    """Return the bigram starting at each word, with null for the last word."""
    return F.transform(
        words, lambda word, index: F.concat(word, F.lit(" "), F.get(words, index + 1))
    )


def _consume_phrase(reading: Column, hit: Column) -> Column:
    """Add a phrase match to the parse state unless a longer match overlaps it. A repeated key starts a new object."""
    objects = reading["objects"]
    field = F.array(F.struct(hit["key"].alias("key"), hit["value"].alias("value")))
    last = F.try_element_at(objects, F.lit(-1))
    extended = F.array_append(
        F.slice(objects, 1, F.size(objects) - 1), F.concat(last, field)
    )
    updated = F.when(~F.array_contains(last["key"], hit["key"]), extended).otherwise(
        F.array_append(objects, field)
    )
    next_state = F.struct(hit["place"] + 2 - hit["is_single"], updated).cast(
        _PARSE_STATE_TYPE
    )
    return F.when(hit["place"] < reading["free"], reading).otherwise(next_state)


@dataclass(frozen=True)
class PhraseModel:
    """Lookup table that maps each known ``phrase`` to a JSON ``key`` and ``value``."""

    table: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, notes_col: str, answer_col: str) -> "PhraseModel":
        """Match each key-value pair in the answers to a co-occurring phrase.

        Prefers a phrase equal to the value, then the highest Dice coefficient.
        """
        objects = parse_json_array(answer_col, "map<string,string>")
        fields = F.array_distinct(F.flatten(F.transform(objects, F.map_entries)))
        words = examples.select(
            ascii_words(notes_col).alias("words"), fields.alias("fields")
        ).dropna()
        phrases = F.array_compact(F.array_union("words", _bigrams(F.col("words"))))
        rows = materialize(words.select(phrases.alias("phrases"), "fields"))
        by_phrase = rows.select(F.explode("phrases").alias("phrase"), "fields")
        phrase_counts = by_phrase.groupBy("phrase").agg(
            F.count("*").alias("phrase_rows")
        )
        field_counts = (
            rows.select(F.inline("fields"))
            .groupBy("key", "value")
            .agg(F.count("*").alias("field_rows"))
        )
        cooccurrences = (
            by_phrase.select("phrase", F.inline("fields"))
            .groupBy("phrase", "key", "value")
            .count()
        )
        pairs = join_on(
            join_on(cooccurrences, phrase_counts, ["phrase"]),
            field_counts,
            ["key", "value"],
        )

        dice = 2 * F.col("count") / (F.col("phrase_rows") + F.col("field_rows"))
        is_exact_match = F.col("phrase") == F.array_join(ascii_words("value"), " ")
        best_phrases = first_per_key(
            pairs, ["key", "value"], [is_exact_match.desc(), dice.desc(), "phrase"]
        )
        mappings = first_per_key(
            best_phrases, ["phrase"], [F.desc("count"), "key", "value"]
        )
        return cls(stage(mappings.select("phrase", "key", "value"), "phrases"))

    def describe(
        self, df: DataFrame, id_col: str, notes_col: str, output_col: str
    ) -> DataFrame:
        """Add a JSON column built by greedy, left-to-right longest phrase matching. ``id_col`` must be unique."""
        words = df.select(id_col, ascii_words(notes_col).alias("words"))
        ngrams = words.select(
            id_col,
            F.posexplode(F.array(_bigrams(F.col("words")), "words")).alias(
                "is_single", "all"
            ),
        )
        phrases = ngrams.select(
            id_col, "is_single", F.posexplode("all").alias("place", "phrase")
        ).dropna()
        hits = salted_lookup(
            phrases,
            self.table,
            ["phrase"],
            scatter_by=[id_col],
            table_rows=self.table.count(),
        )

        sorted_hits = F.sort_array(
            F.collect_list(F.struct("place", "is_single", "key", "value"))
        )
        state = F.aggregate(
            sorted_hits,
            F.struct(F.lit(0), F.array()).cast(_PARSE_STATE_TYPE),
            _consume_phrase,
        )
        json_col = F.to_json(F.transform(state["objects"], F.map_from_entries)).alias(
            output_col
        )
        return lookup(
            df,
            hits.dropna(subset="key").groupBy(id_col).agg(json_col),
            [id_col],
            {output_col: "[]"},
        )
