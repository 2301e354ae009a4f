"""Spellings of one medicine brought together, from free-text drug names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.functions.concepts import simple_lower
from carepath.sources import materialize

# An amount with its unit, also per volume or time: '500mg', '0.9 %', '100 units/ml', '5 mg/5 ml'.
STRENGTH = (r"(?<![\p{L}\p{N}])[0-9][0-9.,]*\s*(?:%|(?:mg|mcg|g|ml|l|meq|mmol|iu|units?)"
            r"(?:\s*/\s*[0-9.]*\s*(?:mg|g|ml|l|hr?|day))?(?![\p{L}\p{N}]))")
# Words for the form of a medicine, which don't name its substance.
FORM_WORDS = ["oral", "solution", "suspension", "syrup", "tablet", "tablets", "tab", "capsule", "capsules", "cap",
              "injection", "extended", "delayed", "release", "xr", "xl", "er", "sr", "cr", "dr"]
LEAST_LETTERS = 7     # shorter words differ by one letter too often without being misspelled
USED_MORE_OFTEN = 10  # a misspelling is at least so many times rarer than the right word


def name_words(drug: str) -> Column:
    """Lower-case words that name the medicine: without strength and form, unless nothing else is left."""
    text = simple_lower(drug)

    def words(c: Column) -> Column:
        return F.filter(F.split(c, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    named = F.filter(words(F.regexp_replace(text, STRENGTH, " ")), lambda w: ~w.isin(FORM_WORDS))
    return F.when(F.size(named) > 0, named).otherwise(words(text))


def misspelled_words(words: DataFrame) -> DataFrame:
    """Columns ``word`` and ``meant`` for rare words one letter away from a far more common one.

    ``words`` has each ``word`` once with its number of uses ``n``. One letter may be added, left out, changed or
    moved. Two such words are equal after leaving out at most one letter of each, so they meet in a join on these
    shortened forms and no other pairs are compared. Words with digits are never changed.
    """
    long = words.where((F.length("word") >= LEAST_LETTERS) & ~F.col("word").rlike(r"\p{N}"))
    shortened = F.transform(F.sequence(F.lit(1), F.length("word")),
                            lambda i: F.concat(F.substring("word", F.lit(1), i - 1),
                                               F.substring("word", i + 1, F.length("word"))))
    forms = long.select("word", "n", F.explode(F.array_distinct(F.concat(F.array("word"), shortened))).alias("form"))
    rare, common = forms, forms.select(F.col("word").alias("meant"), F.col("n").alias("uses"), "form")

    def letters(c: str) -> Column:
        return F.array_sort(F.split(c, ""))
    near = (F.levenshtein("word", "meant") <= 1) | (letters("word") == letters("meant"))
    pairs = (rare.join(common, "form").where((F.col("n") * USED_MORE_OFTEN <= F.col("uses")) & near)
             .groupBy("word").agg(F.collect_set(F.struct("uses", "meant")).alias("near")))
    # A word that is itself misspelled is nobody's right word.
    choices = pairs.select("word", F.explode("near").alias("to"))
    right = choices.join(pairs.select(F.col("word").alias("wrong")), F.col("to.meant") == F.col("wrong"), "left_anti")
    return right.groupBy("word").agg(F.max("to")["meant"].alias("meant"))


def drug_name_spellings(prescriptions: DataFrame) -> DataFrame:
    """Each stored ``drug`` text with its number of prescription rows and the ``medicine`` it names.

    Letter case, white space, punctuation, word order, strength, form and misspelled long words make no
    difference. ``medicine`` is the cleaned name as most often written, and ``n_spellings`` counts its texts.
    Missing names are left out; texts without a letter or digit share the empty medicine.
    """
    names = materialize(prescriptions.where(F.col("drug").isNotNull()).groupBy("drug")
                        .agg(F.count(F.lit(1)).alias("n_rows")).withColumn("words", name_words("drug")), "drug-names")
    placed = names.select("drug", "n_rows", F.posexplode_outer("words").alias("place", "word"))
    uses = placed.where("word IS NOT NULL").groupBy("word").agg(F.sum("n_rows").alias("n"))
    meant = F.coalesce("meant", "word")
    in_order = F.array_sort(F.collect_list(F.when(F.col("word").isNotNull(), F.struct("place", meant.alias("word")))))["word"]
    cleaned = materialize(
        placed.join(misspelled_words(materialize(uses, "drug-words")), "word", "left").groupBy("drug", "n_rows")
        .agg(in_order.alias("words"))
        .select("drug", "n_rows", F.array_join("words", " ").alias("name"),
                F.array_join(F.array_sort(F.array_distinct("words")), " ").alias("key")), "cleaned-names")
    written = cleaned.groupBy("key", "name").agg(F.sum("n_rows").alias("n"), F.count(F.lit(1)).alias("texts"))
    medicines = written.groupBy("key").agg(F.max(F.struct("n", "name"))["name"].alias("medicine"),
                                           F.sum("texts").alias("n_spellings"))
    return cleaned.join(medicines, "key").select("drug", "medicine", "n_rows", "n_spellings")
