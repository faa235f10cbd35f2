import math
import random
from collections import Counter, defaultdict

import pytest

from citaflow.llm import perplexity
from citaflow.llm.perplexity import judge_perplexity


def _prose(rng, count):
    return " ".join(rng.choice("the river runs past an old mill and over stones to sea élan".split()) for _ in range(count)) + "."


def plain_model(texts):
    """Interpolated modified Kneser-Ney over characters, stated with dictionaries."""
    counts = {4: Counter()}
    for text in texts:
        padded = "\n\n\n" + text
        counts[4].update(padded[place : place + 4] for place in range(len(text)))
    for order in (3, 2, 1):
        counts[order] = Counter(run[1:] for run in counts[order + 1])
    discounts, after = {}, {}
    for order, found in counts.items():
        seen = [max(sum(count == number for count in found.values()), 1) for number in range(1, 5)]
        ratio = seen[0] / (seen[0] + 2 * seen[1])
        discounts[order] = [0, *(min(max(n - (n + 1) * ratio * seen[n] / seen[n - 1], 0.1), n - 0.1) for n in (1, 2, 3))]
        after[order] = defaultdict(list)
        for run, count in found.items():
            after[order][run[:-1]].append(count)

    def chance(run):
        if not run:
            return 1 / 65536
        order, known = len(run), after[len(run)].get(run[:-1])
        if not known:
            return chance(run[1:])
        cut = [discounts[order][min(count, 3)] for count in known]
        count = counts[order][run]
        return (count - discounts[order][min(count, 3)] + sum(cut) * chance(run[1:])) / sum(known)

    def score(text):
        padded = "\n\n\n" + text
        return math.exp(-sum(math.log(chance(padded[place : place + 4])) for place in range(len(text))) / len(text))

    return score


def test_perplexity_equals_a_plain_model(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "PART_CHARS", 900)
    rng = random.Random(9)
    texts = [_prose(rng, rng.randrange(1, 40)) for _ in range(60)] + ["ÉLAN vital", "река и море", "Река", "𝄞 a𝄞", "x", "\n\n\n\n", "the\0end"]
    documents = spark.createDataFrame([(key, text, "en") for key, text in enumerate(texts)], "doc_id long, text string, lang string")
    trusted = spark.createDataFrame([(key,) for key in range(0, len(texts), 2)], "doc_id long")
    score = plain_model([text.replace("𝄞", chr(0xE000 + ord("𝄞") % 6400)) for text in texts[::2]])
    for row in judge_perplexity(documents, trusted).collect():
        assert row.perplexity == pytest.approx(score(texts[row.doc_id].replace("𝄞", chr(0xE000 + ord("𝄞") % 6400))), rel=1e-9)


def test_held_out_prose_stays_and_junk_goes(spark):
    rng = random.Random(4)
    good = [_prose(rng, rng.randrange(20, 90)) for _ in range(300)]
    junk = ["".join(rng.choice("xqz#|$ Q!9") for _ in range(300)) for _ in range(40)] + [good[0].upper()]
    odd = [None, "", _prose(rng, 30_000)]
    rows = [(key, text, "en" if key % 3 else None, 0.5) for key, text in enumerate([*good, *junk, *odd])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, most double")
    trusted = spark.createDataFrame([(key,) for key in [*range(150), None]], "doc_id long")
    kept = {row.doc_id: row.kept for row in judge_perplexity(documents, trusted).collect()}
    assert len(kept) == len(rows)
    assert sum(kept[key] for key in range(len(good))) >= len(good) - 3
    assert not any(kept[len(good) + key] for key in range(len(junk)))
    assert [kept[len(rows) - place] for place in (3, 2, 1)] == [False, False, True]
    assert judge_perplexity(documents, trusted.limit(0)).where("kept").count() == len(rows) - 2
    assert judge_perplexity(documents.limit(0), trusted).count() == 0
