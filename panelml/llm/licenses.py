"""Finding licence notices in texts and naming their families.

Paragraphs (lines) that speak of licences, or share enough word n-grams with a known notice, are
classified by a logistic regression over these n-grams. It is trained on notices of each family, made
from the names of its licences and from their own sentences, and on a bounded sample of those
paragraphs that resemble no notice as the unknown class. A prediction counts if its probability reaches a limit that is learnt from such paragraphs
kept back from training, and if the paragraph shares enough n-grams with a notice of the family.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelml.llm.staging import read_documents, staged

UNKNOWN = "unknown"
SAMPLE_LINES = 1500
LEAST_SHARED = 0.5  # more than this is shared by lines that may be notices
CONFIRMED = 0.7  # shared with a notice of the predicted family, to count
FEATURES = 1 << 15
MOST_PASSED = 0.01  # of the paragraphs that resemble no notice

GNU = {"GPL": "", "LGPL": "lesser ", "AGPL": "affero "}
#: Creative Commons licences by the elements that their codes name.
ELEMENTS = {"by": ("attribution", "attribution"), "nc": ("noncommercial", "non commercial"), "sa": ("sharealike", "share alike"), "nd": ("noderivatives", "no derivatives")}
CC_CODES = ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")

#: What notices call a licence, by family, in lower case and without marks.
NAMES = {
    "Apache-2.0": ("apache license", "apache license version 2.0", "apache license 2.0", "apache 2.0"),
    "MIT": ("mit", "mit license"),
    "BSD": ("bsd", "bsd license", "bsd 2 clause", "bsd 3 clause", "3 clause bsd license"),
    "ISC": ("isc", "isc license"),
    "MPL": ("mpl 2.0", "mozilla public license", "mozilla public license version 2.0"),
    "EPL": ("epl 2.0", "eclipse public license", "eclipse public license version 2.0"),
    "CC0": ("cc0", "cc0 1.0", "cc0 1.0 universal public domain dedication"),
} | {
    family: tuple(name.format(family.lower()) for name in ("{}", "{} 2.0 or later", "{} 3.0 only", "{}v2", "{}v3", "gnu {} v3"))
    + tuple(f"gnu {kind}general public license{version}" for version in ("", " version 2", " version 3", " v3.0"))
    for family, kind in GNU.items()
} | {
    "CC-" + code.upper().replace(" ", "-"): (f"cc {code}", f"cc {code} 4.0")
    + tuple(f"creative commons {' '.join(ELEMENTS[e][way] for e in code.split())}{end}" for way in (0, 1) for end in ("", " 4.0 international license"))
    for code in CC_CODES
}
#: Sentences of the licences themselves, or of the notices that they ask for.
SENTENCES = {
    "Apache-2.0": ("you may not use this file except in compliance with the license you may obtain a copy of the license at",),
    "MIT": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    ),
    "BSD": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    ),
    "ISC": ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",),
    "MPL": ("this source code form is subject to the terms of the mozilla public license",),
    "EPL": ("this program and the accompanying materials are made available under the terms of the eclipse public license",),
    "CC0": ("dedicated to the public domain under cc0",),
    "Proprietary": ("all rights reserved", "no part may be reproduced without written permission"),
} | {family: (f"under the terms of the gnu {kind}general public license as published by the free software foundation",) for family, kind in GNU.items()}
FAMILIES = sorted({*NAMES, *SENTENCES})

#: How notices speak of a licence. Filled with ``NO_FAMILY``, they show what alone tells nothing.
FRAMES = (
    "{}", "{} license", "license {}", "spdx license identifier {}", "licensed under {}", "released under the {}", "available under {}",
    "distributed under the terms of the {}", "this work is licensed under a {}",
)
NO_FAMILY = ("", "these terms", "following conditions", "agreement", "own community license", "license of the author", "version 2.0", "public license", "4.0 international")
PIECE = 8  # words


def _pieces(sentence: str) -> list[str]:
    """Overlapping parts of a sentence; a line of 11 words from its middle holds a whole one."""
    words = sentence.split()
    return [" ".join(words[k : k + PIECE]) for k in range(0, max(len(words) - PIECE // 2, 1), PIECE // 2)]


def _templates(family: str) -> list[str]:
    """What a paragraph must resemble to count as a notice of ``family``. Short names need a word beside them."""
    named = [t for n in NAMES.get(family, ()) for t in ([n] if len(n.split()) > 2 else [f"{n} license", f"license {n}", f"identifier {n}", f"under {n}", f"under the {n}"])]
    return named + [piece for sentence in SENTENCES.get(family, ()) for piece in _pieces(sentence)]


def _examples(family: str) -> list[str]:
    """Training notices of ``family``."""
    named = [frame.format(name) for name in NAMES.get(family, ()) for frame in FRAMES]
    return named + [t for sentence in SENTENCES.get(family, ()) for t in (sentence, *_pieces(sentence))]


TEMPLATES = {family: _templates(family) for family in FAMILIES}
#: Texts with one of these speak of a licence, be it of a known family or not.
CUES = ("licen", "copyright", "all rights reserved", "permission is hereby", "redistribution and use", "public domain", "cc0")
#: Words that most texts hold.
COMMON = frozenset("a all and any are as be by free in is may no of or part person the this to under version with without".split())


def _has_cue(low: str) -> Column:
    return reduce(or_, [F.col(low).contains(cue) for cue in CUES])


def _grams(line: str) -> tuple[Column, Column]:
    """The words of a lower-case line without marks around them, and its single words, pairs and triples."""
    words = F.expr(f"filter(transform(split({line}, '[^\\\\p{{L}}\\\\p{{N}}.]+'), w -> trim(BOTH '.' FROM w)), w -> w <> '')")
    pairs = F.expr("transform(sequence(1, greatest(size(_w) - 1, 1)), k -> concat_ws(' ', slice(_w, k, 2)))")
    triples = F.expr("transform(sequence(1, greatest(size(_w) - 2, 1)), k -> concat_ws(' ', slice(_w, k, 3)))")
    return words, F.array_distinct(F.concat("_w", pairs, triples))


def _grams_of(words: list[str]) -> set[str]:
    """The same n-grams as those of ``_grams``."""
    return {" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)}


def _telling_words() -> list[str]:
    """Words of which every line that shares enough n-grams with a notice holds at least one."""
    telling = set()
    for notice in (t for texts in TEMPLATES.values() for t in texts):
        words = notice.split()
        grams = _grams_of(words)
        left = {g: set(g.split()) for g in grams}
        for word in sorted(set(words), key=lambda w: (w in COMMON, w not in telling, -len(w), w)):
            if len(left) < LEAST_SHARED * len(grams):
                break
            telling.add(word)
            left = {g: held for g, held in left.items() if word not in held}
    return sorted(telling)


def _likeness() -> tuple[Column, Column]:
    """The n-grams of a line that notices hold (``_known``), and the largest share of a notice among them."""
    notices = [sorted(_grams_of(t.split())) for texts in TEMPLATES.values() for t in texts]
    known = F.array_intersect("grams", F.lit(sorted(set().union(*notices))))
    shares = F.transform(F.array(*map(F.lit, notices)), lambda n: F.size(F.array_intersect(n, F.col("_known"))) / F.size(n))
    return known, F.array_max(shares)


def _with_grams(lines: DataFrame) -> DataFrame:
    words, grams = _grams("low")
    return lines.withColumn("_w", words).withColumn("grams", grams).drop("_w")


def _by_family(spark: SparkSession, texts: dict[str, list[str]]) -> DataFrame:
    """One row (family, low) for each text."""
    families = F.array(*[F.struct(F.lit(family).alias("family"), F.lit(held).alias("texts")) for family, held in texts.items()])
    return spark.range(1).select(F.inline(families)).select("family", F.explode("texts").alias("low"))


class LicenseClassifier:
    """A fitted pipeline, its families, and the probability from which a prediction counts."""

    def __init__(self, model: PipelineModel, families: list[str], limit: float):
        self.model, self.families, self.limit = model, families, limit

    def predict(self, lines: DataFrame) -> DataFrame:
        """Adds family and probability to lines with ``grams``; ties go to the first family."""
        chances = vector_to_array("chances")
        names = F.array(*map(F.lit, self.families))
        return (
            self.model.transform(lines)
            .withColumn("_chances", chances)
            .withColumn("probability", F.array_max("_chances"))
            .withColumn("family", F.element_at(names, F.array_position("_chances", F.col("probability")).cast("int")))
            .drop("_chances", "chances", "margins", "counts", "guess")
        )


def fit_license_classifier(ordinary: DataFrame, sample_lines: int = SAMPLE_LINES) -> LicenseClassifier:
    """Trains on notices, and on up to ``sample_lines`` different rows of ``ordinary`` (low), which resemble none.

    The sample holds the lines with the smallest hashes, so equal input gives an equal classifier.
    Every notice is learnt alone and inside an ordinary line. The limit lets at most ``MOST_PASSED``
    of the rows kept back from training pass for a notice.
    """
    spark = ordinary.sparkSession
    families = [*FAMILIES, UNKNOWN]
    label = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    sample = staged(ordinary.distinct().orderBy(F.xxhash64("low"), "low").limit(sample_lines), "ordinary-lines")
    in_order = Window.orderBy(F.xxhash64("low"), "low")
    numbered = sample.select(F.col("low").alias("around"), F.row_number().over(in_order).alias("turn"))
    nothing = [frame.format(text).strip() for frame in FRAMES for text in NO_FAMILY]
    notices = _by_family(spark, {family: _examples(family) for family in FAMILIES} | {UNKNOWN: nothing})
    turn = F.pmod(F.xxhash64("family", "low"), F.lit(max(sample.count(), 1))) + 1
    inside = notices.withColumn("turn", turn).join(numbered, "turn").select("family", F.concat_ws(" ", "low", "around").alias("low"))
    lines = sample.select(F.lit(UNKNOWN).alias("family"), "low")
    rows = _with_grams(notices.unionByName(inside).unionByName(lines)).withColumn("label", label.cast("double"))
    kept_back = (F.col("family") == UNKNOWN) & (F.pmod(F.xxhash64("low"), F.lit(5)) == 0)
    rows = rows.select("grams", "label", "family", "low", kept_back.alias("kept_back")).coalesce(1).sortWithinPartitions("family", "low").cache()
    counter = HashingTF(inputCol="grams", outputCol="counts", binary=True, numFeatures=FEATURES)
    regression = LogisticRegression(
        featuresCol="counts", probabilityCol="chances", rawPredictionCol="margins", predictionCol="guess", family="multinomial", regParam=0.0005, maxIter=40,
        standardization=False,
    )
    model = Pipeline(stages=[counter, regression]).fit(rows.where("not kept_back"))
    found = LicenseClassifier(model, families, 0.5)
    rated = found.predict(rows.where("kept_back").drop("family"))
    wrong = F.when(F.col("family") != UNKNOWN, F.col("probability")).otherwise(0.0)
    highest = rated.agg(F.percentile(wrong, 1 - MOST_PASSED)).first()[0]
    rows.unpersist()
    found.limit = max(0.5, highest or 0.0)
    return found


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence notices in ``docs``, a row for each paragraph that holds one.

    Returns the id, ``line_no`` (from 1), ``family``, ``probability``, ``shared`` (the share of a
    notice's n-grams that the paragraph holds; the best notice counts) and ``paragraph``. A paragraph
    that names a licence of no known family has the family ``unknown``. Texts that are null or empty
    have none. Repeated rows give repeated results. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    lines = docs.select("id", F.posexplode(F.split("text", "\n")).alias("at", "paragraph")).withColumn("low", F.lower("paragraph"))
    words, _ = _grams("low")
    # Only these lines can be notices, so the n-grams of others aren't built.
    near = lines.where(_has_cue("low") | F.arrays_overlap(words, F.lit(_telling_words())))
    known, likeness = _likeness()
    # Exploding keeps the optimizer from building the n-grams again for every notice.
    near = _with_grams(near).select("id", "at", "paragraph", "low", F.explode(F.array(known)).alias("_known")).withColumn("likeness", likeness)
    named = staged(near.where(_has_cue("low") | (F.col("likeness") > LEAST_SHARED)).drop("_known"), "licence-lines")
    classifier = fit_license_classifier(named.where(F.col("likeness") < LEAST_SHARED / 2).select("low"))
    known = _with_grams(_by_family(docs.sparkSession, TEMPLATES)).groupBy(F.col("family").alias("of")).agg(F.collect_list("grams").alias("notices"))
    found = classifier.predict(_with_grams(named)).join(F.broadcast(known), F.col("family") == F.col("of"), "left")
    shares = F.transform("notices", lambda n: F.size(F.array_intersect(n, F.col("grams"))) / F.size(n))
    shared = F.coalesce(F.array_max(shares), F.lit(0.0))
    sure = (F.col("probability") >= classifier.limit) & (F.col("shared") >= CONFIRMED)
    return found.withColumn("shared", shared).select(
        F.col("id").alias(id_column), (F.col("at") + 1).cast("long").alias("line_no"),
        F.when(sure, F.col("family")).otherwise(UNKNOWN).alias("family"), "probability", "shared", "paragraph",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of all documents."""
    return find_licenses(read_documents(spark, data_dir, "doc_id", "text"))
