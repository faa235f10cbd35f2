import random
import re

from citaflow.llm.quality_rules import judge_quality
from tests.llm.brute_force import words


def _counts(text):
    found, text = words(text), text or ""
    runs = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    repeated = {i + step for i, run in enumerate(runs) if runs.count(run) > 1 for step in range(3)}
    lines = [line for line in text.split("\n") if words(line)]
    failed = len(found) < 50 or 100 * len(repeated) > 50 * len(found)
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def _texts():
    rng = random.Random(2)
    prose = [" ".join(rng.choice("the river runs past an old mill and over stones to sea".split()) + str(rng.randrange(9)) for _ in range(90)) for _ in range(40)]
    junk = [" ".join(f"{rng.choice('xyz')}{rng.randrange(9)}#$" for _ in range(90)) for _ in range(12)]
    odd = [None, "", " \n\t", "a b c a b c", "x y z\nx y z\n\n \nx y z \r\n", "one\x0btwo\x0cthree # 𝒳é", "la " * 3000, "a b a b a"]
    return prose, junk, odd


def test_counts_equal_plain_python_and_junk_goes(spark):
    prose, junk, odd = _texts()
    texts = dict(enumerate([*prose, *junk, *odd]))
    documents = spark.createDataFrame([(*item, "w") for item in texts.items()], "doc_id long, text string, words string").repartition(3)
    trusted = spark.createDataFrame([(place,) for place in [*range(25), None]], "doc_id long")
    rows = {row.document.doc_id: row for row in judge_quality(documents, trusted).collect()}
    assert len(rows) == len(texts)
    for key, text in texts.items():
        row = rows[key]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == _counts(text), text
        assert row.kept == (key < len(prose)), (key, row.ratio)


def test_without_trusted_or_any_documents(spark):
    prose, _, _ = _texts()
    documents = spark.createDataFrame(list(enumerate(prose)), "doc_id long, text string")
    nobody = documents.select("doc_id").limit(0)
    assert judge_quality(documents, nobody).where("kept").count() == len(prose)
    assert judge_quality(documents.limit(0), nobody).count() == 0


def test_a_few_words_that_trusted_texts_avoid_are_enough(spark):
    rng = random.Random(6)
    clean = [" ".join(f"{rng.choice(['river', 'mill', 'stone', 'sea'])}{rng.randrange(50)}" for _ in range(200)) for _ in range(300)]
    # Made-up words stand for insults: four in two hundred.
    rude = [" ".join([*text.split()[:196], *(f"grumbl{rng.randrange(3)}" for _ in range(4))]) for text in clean[200:260]]
    documents = spark.createDataFrame(list(enumerate([*clean, *rude])), "doc_id long, text string")
    trusted = documents.select("doc_id").where("doc_id < 150")
    rows = {row.document.doc_id: row for row in judge_quality(documents, trusted).collect()}
    assert all(rows[key].kept and rows[key].n_avoided == 0 for key in range(len(clean)))
    assert all(not rows[len(clean) + key].kept and rows[len(clean) + key].n_avoided == 4 for key in range(len(rude)))
