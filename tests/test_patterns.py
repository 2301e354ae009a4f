"""Comorbidity patterns and drug spellings against brute force on small tables."""

from __future__ import annotations

from itertools import combinations

import pytest

from carepath.operators.drug_names import drug_name_spellings, misspelled_words
from carepath.operators.patterns import comorbidity_patterns
from carepath.plans import reports
from tests.helpers import data_dir

CATS = ["A", "B", "C", "D"]


def test_patterns_equal_counting_every_set(spark):
    # Stays by number: flags follow from its digits, every seventh has no flags row, every third came back.
    stays = [(i, int(i % 3 == 0)) for i in range(140)]
    held = {i: {c for k, c in enumerate(CATS) if i % (k + 2) == 0} for i, _ in stays if i % 7}
    flags = spark.createDataFrame([(i, *[c in has for c in CATS]) for i, has in held.items()],
                                  "hadm_id long, " + ", ".join(f"elix_{c.lower()} boolean" for c in CATS))
    cohort = spark.createDataFrame(stays, "hadm_id long, readmitted_30d int")
    got = {tuple(r["categories"]): r for r in comorbidity_patterns(cohort, flags, categories=CATS).collect()}
    share = {c: sum(c in has for has in held.values()) / len(stays) for c in CATS}
    want = {}
    for size in (2, 3, 4):
        for cats in combinations(CATS, size):
            having = [i for i, has in held.items() if has.issuperset(cats)]
            if len(having) * 20 >= len(stays):
                want[cats] = having
    assert set(got) == set(want) and any(len(cats) == 3 for cats in want)
    for cats, having in want.items():
        chance = 1.0
        for c in cats:
            chance *= share[c]
        assert got[cats]["n_admissions"] == len(having)
        assert got[cats]["lift"] == pytest.approx(len(having) / len(stays) / chance)
        assert got[cats]["readmission_rate"] == pytest.approx(sum(i % 3 == 0 for i in having) / len(having))


def test_patterns_of_an_empty_cohort(spark):
    cohort = spark.createDataFrame([], "hadm_id long, readmitted_30d int")
    flags = spark.createDataFrame([], "hadm_id long, elix_a boolean, elix_b boolean")
    assert comorbidity_patterns(cohort, flags, categories=["A", "B"]).collect() == []


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_single_shares_bound_the_patterns(spark, name):
    single = {r["category"]: r for r in reports.comorbidity_prevalence(spark, data_dir(name)).collect()}
    found = reports.comorbidity_patterns(spark, data_dir(name)).collect()
    assert found
    for r in found:
        assert r["categories"] == sorted(set(r["categories"])) and len(r["categories"]) > 1
        assert r["n_admissions"] <= min(single[c]["n_admissions"] for c in r["categories"])


def test_spellings_of_one_medicine_meet(spark):
    # Made-up orders; the misspelled names are deliberate.
    drugs = (["Metformin"] * 40 + ["METFORMIN 500mg", "metformin XR (Extended Release)", "Metfromin", "metformn", " metformin "]
             + ["Vitamin B"] * 30 + ["Vitamin C", "Vitamin B12", "İnsulin  Glargine", "INSULIN GLARGINE", "Insulin"]
             + ["Glipizide/Metformin", "metformin-glipizide 5 mg/500 mg", "Sodium Chloride 0.9%", "sodium chloride", "Oral Solution",
                "", " -- ", None])
    table = spark.createDataFrame([(d,) for d in drugs], "drug string")
    got = {r["drug"]: r for r in drug_name_spellings(table).collect()}
    assert set(got) == set(drugs) - {None}
    groups = {}
    for drug, r in got.items():
        assert r["n_rows"] == drugs.count(drug)
        groups.setdefault(r["medicine"], set()).add(drug)
    assert all(got[d]["n_spellings"] == len(texts) for texts in groups.values() for d in texts)
    assert groups["metformin"] == {"Metformin", "METFORMIN 500mg", "metformin XR (Extended Release)", "Metfromin", "metformn",
                                   " metformin "}
    assert groups["insulin glargine"] == {"İnsulin  Glargine", "INSULIN GLARGINE"}
    assert groups["sodium chloride"] == {"Sodium Chloride 0.9%", "sodium chloride"}
    assert got["Glipizide/Metformin"]["medicine"] == got["metformin-glipizide 5 mg/500 mg"]["medicine"]
    assert [groups[n] for n in ("vitamin b", "vitamin c", "vitamin b12", "insulin", "oral solution", "")] == [
        {"Vitamin B"}, {"Vitamin C"}, {"Vitamin B12"}, {"Insulin"}, {"Oral Solution"}, {"", " -- "}]


def test_misspelled_words_equal_all_pairs(spark):
    def one_letter_away(a, b):
        shorter = {a[:i] + a[i + 1:] for i in range(len(a))}, {b[:i] + b[i + 1:] for i in range(len(b))}
        if len(a) == len(b):
            changed = sum(x != y for x, y in zip(a, b)) == 1
            return changed or bool(shorter[0] & shorter[1]) and sorted(a) == sorted(b)
        return b in shorter[0] or a in shorter[1]

    base = "abcabcab"
    words = {"short": 500, "shart": 1}
    for i in range(len(base)):
        words |= {base[:i] + base[i + 1:]: 5, base[:i] + "x" + base[i:]: 7, base[:i] + "y" + base[i + 1:]: 200,
                  base[:i] + "yz" + base[i + 2:]: 3, base[1:i] + base[0] + base[i:]: 2}
    words[base] = 1500
    got = {r["word"]: r["meant"] for r in misspelled_words(
        spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    near = {a: [b for b in words if len(a) >= 7 and len(b) >= 7 and words[a] * 10 <= words[b] and one_letter_away(a, b)] for a in words}
    want = {a: max((words[b], b) for b in bs if not near[b])[1] for a, bs in near.items() if any(not near[b] for b in bs)}
    assert got == want and base in want.values()
