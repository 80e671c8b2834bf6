"""Tests for language identification."""

from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from closebook.llm import queries
from closebook.llm.corpus import read_table
from closebook.llm.language_id import identify_languages, train_language_model
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import edge_case_rows, documents

TRAINING = [
    ("en", "the cat is walking and the dog is talking"),
    ("en", "singing in the rain with nothing"),
    ("de", "die Katze und die Zeitung über der Wohnung"),
    ("ru", "кошка и собака гуляют"),
    ("de", None),
    (None, "unlabelled unlabelled unlabelled"),
    ("en", ""),
]


def train_model(spark, rows=TRAINING, **options):
    return train_language_model(
        spark.createDataFrame(rows, "lang STRING, text STRING"), **options
    )


def test_matches_words_first_then_backs_off_to_shorter_ngrams(spark):
    cases = {
        "THE dog": "en",
        "«ÜBER»": "de",
        "Heizung": "de",
        "jumping": "en",
        "лук": "ru",
        "the the the " + "die " * 50_000: "de",
        "漢字": "en",
        "12 + 3 → \u0301 …": "und",
        "": "und",
        None: "und",
    }
    predictions = identify_languages(
        documents(spark, list(enumerate(cases))), train_model(spark)
    )
    assert_rows(predictions.select("doc_id", "lang_pred"), enumerate(cases.values()))
    assert not predictions.filter(
        "(lang_pred = 'und') != (score = 0) OR score > 1"
    ).count()


def test_known_word_is_scored_by_word_frequency_not_ngrams(spark):
    rows = [("xx", "aaaa aaaa aaaa b"), ("yy", "aaaa aaaaa aaaaaa aaaaaaa")]
    predictions = identify_languages(
        documents(spark, [(1, "aaaa")]), train_model(spark, rows)
    )
    assert_rows(predictions.select("lang_pred", F.round("score", 5)), [("xx", 0.75)])


def test_handles_edge_case_rows_with_small_and_untrained_models(spark):
    docs = documents(spark, edge_case_rows())
    predictions = collect_rows(
        identify_languages(docs, train_model(spark, max_entries=40))
    )
    assert len(predictions) == len(edge_case_rows()) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    untrained_predictions = identify_languages(docs, train_model(spark, [])).drop(
        "doc_id"
    )
    assert_rows(untrained_predictions.distinct(), [("und", 0.0)])


def test_classifies_held_out_documents_without_label_leakage(spark, corpus, tmp_path):
    docs = read_table(spark, corpus, "documents")
    masked_lang = expr("IF(crc32(CAST(doc_id AS STRING)) % 3 = 1, 'leaked', lang)")
    docs.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    held_out = (
        queries.languages(spark, str(tmp_path)).filter("held_out").join(docs, "doc_id")
    )
    n_correct, n_total = held_out.selectExpr(
        "count_if(lang_pred = lang)", "count(*)"
    ).first()
    assert n_total > 300 and n_correct / n_total > 0.98
