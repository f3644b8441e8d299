"""Leaked credentials in texts: candidate strings, sorted by a random forest.

Any long string with a digit could be a credential, and most are not. The forest judges each
by its length, its changes between kinds of characters, the share of it that dictionary words
cover, the path of its text and the words beside it. It is trained on labelled findings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The least length of a candidate, and the words kept from before it.
LEAST_LENGTH, WORDS_BEFORE = 16, 3
TREES, DEPTH, SEED = 40, 6, 7
_RUN, _PADDED = "[A-Za-z0-9+/_-]", "(?![A-Za-z0-9+/_=-])"
# A whole run with a digit; what pads it counts towards its length.
_CANDIDATE = (
    f"(?<!{_RUN})(?={_RUN}*[0-9])(?:{_RUN}{{{LEAST_LENGTH},}}(?:={{1,2}}{_PADDED})?"
    f"|{_RUN}{{{LEAST_LENGTH - 1}}}={{1,2}}{_PADDED}|{_RUN}{{{LEAST_LENGTH - 2}}}=={_PADDED})"
)

# Frequent parts of names and sentences; a string made of them is rarely random.
DICTIONARY = (
    "about account action after api application background base before button cache change class client code color "
    "component config content context control core count create data date default delete description details document "
    "element email error event example false field file filter first form format function group handler header height "
    "home image index info input instance item label language last level library line link list local login main manager "
    "message method mobile model module name node number object option order package page param parent path permission "
    "player plugin point position process product profile project property provider public query read record release "
    "report request resource response result return role root search section select server service session setting "
    "sheet size source start state static status string style submit system table template test text theme time title "
    "token true type update upload user value version video view widget width window world write"
).split()
_CREDENTIAL = r"(?i)(secret|token|passw|pwd|credential|private|auth|bearer|api.?key|access.?key|signing)"
_HARMLESS = r"(?i)(sha\d*|md5|hash|digest|checksum|commit|revision|uuid|guid|isbn|phone|order|example|sample|version)"
_TEST_PATH = r"(?i)(test|spec|fixture|mock|example|sample|demo|doc|vendor|\.lock|\.min\.)"
_CONFIG_PATH = r"(?i)(\.env|conf|setting|secret|deploy|\.ya?ml|\.properties|\.toml|\.ini|\.pem|\.key)"

FEATURES = [
    "length", "transitions", "digits", "capitals", "covered", "assigned",
    "credential_before", "harmless_before", "credential_after", "test_path", "config_path",
]


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Every string of ``docs`` that could be a credential.

    A candidate is a run of at least :data:`LEAST_LENGTH` letters, digits and ``+/_-`` with a
    digit in it, and the ``=`` that pad it at its end. Any other ``=`` parts a name from its
    value. Returns ``doc_id``, ``path``, ``word`` (the number of the word it is in, from 0; a
    word can hold several), ``value``, ``before`` and ``after``. ``before`` is the text of its
    own word since the candidate before it, with that one if it is the name of this; the first
    of a word also has the words before. ``after`` is the next word, for the last of a word.
    Null and empty texts have none. Other columns are ignored.
    """
    words = docs.select(
        F.col(id_col).alias("doc_id"), F.col(path_col).cast("string").alias("path"), F.split(F.col(text_col), r"\s+").alias("words")
    )

    def could_be(word: Column) -> Column:
        return (F.length(word) >= LEAST_LENGTH) & word.rlike("[0-9]") & word.rlike(_CANDIDATE)

    def inside(i: Column) -> Column:
        """The candidates of word ``i``."""
        # \\G lets each match start only where the last one ended, so a long word is read once.
        parts = [F.regexp_extract_all(F.get("words", i), F.lit(rf"(?s)\G(.*?)({_CANDIDATE})"), F.lit(group)) for group in (1, 2)]
        first = F.greatest(i - WORDS_BEFORE, F.lit(0))
        earlier = F.concat(F.array_join(F.slice("words", first + 1, i - first), " "), F.lit(" "))

        def candidate(part: Column, at: Column) -> Column:
            named = part["gap"].rlike("^[\"'`]?[=:]")
            return F.struct(
                i.alias("word"),
                part["value"].alias("value"),
                F.concat(F.when(at == 0, earlier).when(named, part["last"]).otherwise(""), part["gap"]).alias("before"),
                F.when(part["next"].isNull(), F.coalesce(F.get("words", i + 1), F.lit(""))).otherwise("").alias("after"),
            )

        last = F.concat(F.array(F.lit("")), parts[1])
        following = F.slice(parts[1], F.lit(2), F.size(parts[1]))
        zipped = F.arrays_zip(parts[0].alias("gap"), parts[1].alias("value"), last.alias("last"), following.alias("next"))
        return F.transform(F.filter(zipped, lambda part: part["value"].isNotNull()), candidate)

    at = F.filter(F.transform("words", lambda word, i: F.when(could_be(word), i)), lambda i: i.isNotNull())
    found = words.where(F.exists("words", could_be)).select("doc_id", "path", F.explode(F.flatten(F.transform(at, inside))).alias("found"))
    return found.select("doc_id", "path", "found.*")


def with_features(findings: DataFrame) -> DataFrame:
    """``findings`` with one numeric column per name in :data:`FEATURES`; nulls count as empty."""
    value, before, after, path = (F.coalesce(F.col(c), F.lit("")) for c in ("value", "before", "after", "path"))
    length = F.greatest(F.length(value), F.lit(1))
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "9")
    uncovered = F.regexp_replace(F.lower(value), "(" + "|".join(sorted(DICTIONARY, key=len, reverse=True)) + ")", "")
    columns = {
        "length": F.length(value),
        "transitions": F.length(kinds) / length,
        "digits": F.length(F.regexp_replace(value, "[^0-9]", "")) / length,
        "capitals": F.length(F.regexp_replace(value, "[^A-Z]", "")) / length,
        "covered": 1 - F.length(uncovered) / length,
        "assigned": before.rlike(r"[=:]\s*[\"'`]?$"),
        "credential_before": before.rlike(_CREDENTIAL),
        "harmless_before": before.rlike(_HARMLESS),
        "credential_after": after.rlike(_CREDENTIAL),
        "test_path": path.rlike(_TEST_PATH),
        "config_path": path.rlike(_CONFIG_PATH),
    }
    return findings.select("*", *[columns[name].cast("double").alias(f"feature_{name}") for name in FEATURES])


def train_filter(labelled: DataFrame) -> PipelineModel | None:
    """A random forest from findings with a ``label``: 1 for a real credential, 0 for a false alarm.

    ``labelled`` has the columns of :func:`find_candidates` but for ``doc_id`` and ``word``; rows
    without a label are left out. Without examples of both labels there is nothing to learn, and no model.
    """
    if labelled.where("label is not null").select("label").distinct().count() < 2:
        return None
    rows = with_features(labelled.where("label is not null").withColumn("label", F.col("label").cast("double")))
    forest = RandomForestClassifier(
        numTrees=TREES, maxDepth=DEPTH, seed=SEED, featuresCol="features", probabilityCol="probabilities"
    )
    assemble = VectorAssembler(inputCols=[f"feature_{name}" for name in FEATURES], outputCol="features")
    return Pipeline(stages=[assemble, forest]).fit(rows)


def judge_findings(findings: DataFrame, model: PipelineModel | None) -> DataFrame:
    """The findings with ``score``, the forest's probability of a real credential, and
    ``is_secret`` (at least 0.5). Values are replaced by their SHA-256, so that reports do not
    spread the credentials they are about. Without a model every finding scores 0."""
    if model is None:
        judged = findings.withColumn("score", F.lit(0.0))
    else:
        judged = model.transform(with_features(findings)).withColumn("score", vector_to_array("probabilities")[1])
    return judged.select(
        "doc_id",
        "path",
        "word",
        F.length("value").alias("length"),
        F.sha2("value", 256).alias("value_sha256"),
        "score",
    ).withColumn("is_secret", F.col("score") >= 0.5)
