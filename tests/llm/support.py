"""Synthetic text and small tables for the corpus tests."""

import random

import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ko ku ta to tu ma mo na ni".split(),
    "bb": "sch ber lich ung ver ein pf ö ß".split(),
    "cc": "ло ми да ст ов ка ре".split(),
}


def words(seed, n_words, lang="aa"):
    """Generate synthetic words deterministically from a seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def make_text(seed, n_words, lang="aa"):
    return " ".join(words(seed, n_words, lang))


def make_corpus(n_documents, n_words=40):
    """Generate ``(doc_id, text, lang)`` rows, cycling through the three languages."""
    languages = list(SYLLABLES)
    return [
        (i, make_text(i, n_words, languages[i % 3]), languages[i % 3])
        for i in range(n_documents)
    ]


def make_documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` rows."""
    return spark.createDataFrame([(*row, None)[:3] for row in rows], DOCUMENT_SCHEMA)


def read_table_rows(data_dir, table):
    """Read a Parquet table as a list of dicts, without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def assert_gradients(weights, gradients, loss_fn):
    """Check each gradient's largest-magnitude entries against central finite differences."""
    for name, gradient in gradients.items():
        for index in abs(gradient).ravel().argsort()[-6:]:
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                weights[name].flat[index] += step
                losses.append(loss_fn())
            numerical_grad = (losses[0] - losses[1]) / 2e-6
            assert abs(numerical_grad - gradient.flat[index]) <= 1e-6 + 1e-4 * abs(
                numerical_grad
            ), name
