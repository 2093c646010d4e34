"""Tests for text normalization and stemming. All texts, including corrupted ones, are synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from aidsift.functions import cleaning, stemming
from aidsift.functions.cleaning import clean_message, normalize_text
from aidsift.functions.stemming import stem
from aidsift.queries.text import clean_text
from aidsift.queries.text_sql import NORMALIZED_TEXT
from tests.support import assert_same_table, run_sql, write_tables

NORMALIZATION_CASES = {
    "food\nwater": "food + water",
    "tents\tnow": "tents now",
    "end\rstart": "end start",
    "nul\x00s": "nul ! s",
    "The bridge and THE road": "bridge and road",
    "the, the": "the",
    "go to us now": "now",
    "wide\xa0the gap\u3000the\x85here": "wide gap here",
    "zaléwo 😢😢😢 (tag) #top @you a_b": "zal wo tag top you a b",
    "a;b<c>d": "a;b<c d",
    "what's": "what is",
    "people's": "people",
    "'send": "end",
    "they've": "they have",
    "can't": "ca not",
    "i'm": "i am",
    "they're": "they are",
    "i'd": "i would",
    "we'll": "we will",
    "one,two.three/four": "one two three four",
    "yes!2^3+4-5=6": "yes ! 2 ^ 3 + 4 - 5 = 6",
    "o'clock": "o clock",
    "10k 5kg 1kk ink": "10000 5000g 1000k ink",
    "6:30": "6 : 30",
    "kits e.g soap": "kits eg soap",
    "unit b.g here": "unit bg here",
    "from u.s army": "from american army",
    "u.s army": "u s army",
    "call 9/11 now": "call911now",
    "e-mail": "email",
    "raj kumar": "rajkumar",
    "İS": "i s",
    "": "",
    None: "",
}

# Word/stem pairs from the published Porter2 description and sample vocabulary.
STEMMING_CASES = """
    caresses caress, ponies poni, ties tie, cries cri, gas gas, gaps gap, kiwis kiwi, this this,
    agreed agre, feed feed, luxuriated luxuri, hopping hop, hoping hope, filing file, sing sing,
    cry cri, by by, say say, skies sky, dying die, news news, innings inning, proceeds proceed,
    generously generous, communism communism, arsenal arsenal, emergency emerg, supplies suppli,
    consign consign, consignment consign, consistency consist, consistently consist,
    consolation consol, consolatory consolatori, consolidating consolid, consolingly consol,
    conspicuously conspicu, conspiracy conspiraci, conspirators conspir, constables constabl,
    constancy constanc, knackeries knackeri, knavish knavish, kneeling kneel, knightly knight,
    knitting knit, knives knive, knocker knocker, relational relat, conditional condit,
    digitizer digit, hopefulness hope, sensibility sensibl, electrical electr, adoption adopt,
    formative format, controlling control, analogy analog, youth youth, 10000 10000, 5000g 5000g
"""


@pytest.fixture(scope="module")
def normalized(spark):
    texts_df = spark.createDataFrame(
        [(text,) for text in NORMALIZATION_CASES], "text string"
    )
    return dict(texts_df.select("text", normalize_text(col("text"), ["the"])).collect())


@pytest.mark.parametrize(("text", "expected"), NORMALIZATION_CASES.items())
def test_normalization_step(normalized, text, expected):
    assert normalized[text] == expected


@pytest.mark.parametrize(
    ("word", "expected"), [pair.split() for pair in STEMMING_CASES.split(",")]
)
def test_stem_matches_porter2_reference(word, expected):
    assert stem(word) == expected


@given(st.text("abcdegilnostuyz09;<", max_size=12))
def test_stem_is_non_empty_lowercase_and_no_longer_than_input(word):
    result = stem(word)
    assert bool(result) == bool(word)
    assert result == result.lower()
    assert len(result) <= len(word)


def test_cleaning_preserves_word_order_and_repeats_without_truncating(spark):
    long_text = "flooding " * 50_000 + "supplies"
    texts = [("The bridges can't hold 10k trucks!",), (long_text,), (None,)]
    df = spark.createDataFrame(texts, "text string")
    cleaned = dict(df.select("text", clean_message(col("text"), ["the"])).collect())
    assert cleaned == {
        texts[0][0]: "bridg ca not hold 10000 truck !",
        long_text: "flood " * 50_000 + "suppli",
        None: "",
    }


def test_each_distinct_word_is_rewritten_once_per_batch(monkeypatch):
    input_sizes = set()
    original_rewrite = cleaning._rewrite

    def spy_rewrite(words, rule):
        input_sizes.add(len(words))
        return original_rewrite(words, rule)

    monkeypatch.setattr(cleaning, "_rewrite", spy_rewrite)
    texts = pa.array(["the town's 10k", "10k the 10k", "the"] * 500)
    result = cleaning._filter_and_rewrite_words(texts, pa.array(["the"]))
    assert result.to_pylist() == ["town  10000", "10000 10000", ""] * 500
    assert input_sizes == {3}


def test_worker_caches_stems_across_tasks(monkeypatch):
    def run_task():
        return next(
            stemming._stem_batches(iter([pa.array(["flooded roads"])]))
        ).to_pylist()

    assert run_task() == ["flood road"]
    monkeypatch.setattr(
        stemming, "_singular", lambda word: pytest.fail(f"{word} stemmed again")
    )
    assert run_task() == ["flood road"]


def test_rule_interactions_within_and_across_words_match_sql(spark, tmp_path):
    rng = random.Random(4)
    fragments = [old for old, _ in cleaning.REPLACEMENTS] + [
        *"egbusjk91 \n\x00\x85\xa0\u2028\u200bé😢#"
    ]
    fragments += ["the", "THE", "mail", "11", "   "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(5000)]
    messages = [(seq, seq, text, None, None) for seq, text in enumerate(texts)]
    data_dir = write_tables(tmp_path, messages=messages, stop_words=[("the",)])
    assert_same_table(clean_text(spark, data_dir), run_sql(NORMALIZED_TEXT, data_dir))
