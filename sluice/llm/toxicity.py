"""Toxicity of documents under two Kneser-Ney models, one learned from toxic
texts and one from ordinary ones.

Both models predict a word letter by letter from the letters before it, so
inflected and misspelt insults count as well.  Each interpolates the counts of
its own class with a distribution over shorter contexts that both share
(Kneser and Ney, "Improved backing-off for m-gram language modeling", ICASSP
1995): where a class has seen little, the two agree and the word tells nothing.

Even a toxic text consists mostly of ordinary words.  Its words are therefore
taken to come from the toxic model with a small probability and from the
ordinary one otherwise.  The mean difference of the two log-likelihoods per
word, so that long texts weigh no more than short ones, becomes a probability
through a logistic curve fitted on labelled texts that the counts left out.

The models hold what at most ``max_labelled`` texts have taught them; they are
sent to every task.  The counts themselves are Spark tables.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import read
from sluice.session import written

ORDER = 6
DISCOUNT = 0.75
# What one or two texts of a class say about a word is left to the shared counts.
TEXT_DISCOUNT = 2.0
TOXIC_SHARE = 0.03
MAX_LABELLED = 50_000
REMEMBERED_WORDS = 500_000
WORD = re.compile(r"[^\W\d_]+")


def words(text: str | None) -> list[str]:
    """Lower-cased runs of letters."""
    return WORD.findall((text or "").lower())


def word_texts(labelled: DataFrame) -> DataFrame:
    """Per ``word``, in how many toxic and in how many ordinary texts it occurs."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = defaultdict(lambda: [0, 0])

        def flush() -> pa.RecordBatch:
            ordinary, toxic = np.array(list(seen.values()), dtype=np.int64).reshape(-1, 2).T
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(toxic), pa.array(ordinary)],
                                              names=["word", "toxic", "ordinary"])

        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                for word in set(words(text.as_py())):
                    seen[word][toxic] += 1
                if len(seen) >= REMEMBERED_WORDS:
                    yield flush()
                    seen.clear()
        yield flush()

    return (labelled.select("text", F.col("toxic").cast("int").alias("toxic"))
            .mapInArrow(counts, "word string, toxic bigint, ordinary bigint")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))


def letter_counts(texts: DataFrame, order: int) -> DataFrame:
    """Per ``gram`` of up to ``order`` letters, the last of them predicted by
    the others: ``toxic`` and ``ordinary`` counts.  Grams reach back to the
    start of the word (``^``), and ``$`` ends it."""
    marked = texts.select(F.concat(F.lit("^"), "word", F.lit("$")).alias("m"), "toxic", "ordinary")
    at = marked.select("m", "toxic", "ordinary", F.explode(F.sequence(F.lit(2), F.length("m"))).alias("k"))
    gram = F.expr(f"substring(m, greatest(k - {order - 1}, 1), least(k, {order}))")
    return at.groupBy(gram.alias("gram")).agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _context(gram: str) -> Column:
    return F.expr(f"left({gram}, length({gram}) - 1)")


def shared_probabilities(grams: DataFrame) -> DataFrame:
    """Per ``rest``, a gram without its first letter, the probability ``p`` of
    its last letter: each shorter context is weighed by how many different
    letters come before it, in toxic and ordinary texts alike."""
    endings = grams.select(F.explode(F.expr("transform(sequence(1, length(gram) - 1), k -> substring(gram, k))"))
                           .alias("longer")).distinct()
    kinds = endings.groupBy(F.expr("substring(longer, 2)").alias("ending")).agg(F.count("*").alias("n"))
    kinds = written(kinds, "letter-kinds")
    contexts = kinds.groupBy(_context("ending").alias("context")).agg(F.sum("n").alias("total"), F.count("*").alias("types"))
    steps = (kinds.withColumn("context", _context("ending")).join(contexts, "context")
             .select("ending", F.struct(F.length("ending").alias("size"), ((F.col("n") - DISCOUNT) / F.col("total")).alias("own"),
                                        (DISCOUNT * F.col("types") / F.col("total")).alias("back")).alias("step")))
    letters = kinds.where(F.length("ending") == 1).count()
    rests = grams.select(F.expr("substring(gram, 2)").alias("rest")).distinct()
    # At most ``order`` steps belong to a gram.
    return (rests.withColumn("ending", F.explode(F.expr("transform(sequence(1, length(rest)), k -> substring(rest, k))")))
            .join(steps, "ending").groupBy("rest").agg(F.sort_array(F.collect_list("step")).alias("steps"))
            .select("rest", F.aggregate("steps", F.lit(1.0 / max(letters, 1)), lambda p, s: s["own"] + s["back"] * p).alias("p")))


def letter_model(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """The two models as one table: ``key`` and ``ratio``, the logarithm of
    toxic over ordinary probability.  A key is the hash of a gram that either
    class has seen, or of a context, for any letter that neither has seen
    after it."""
    grams = written(letter_counts(texts, order), "letter-counts").withColumn("context", _context("gram"))
    contexts = grams.groupBy("context").agg(
        *(F.sum(c).alias(f"{c}_total") for c in ("toxic", "ordinary")),
        *(F.sum(F.least(F.col(c), F.lit(TEXT_DISCOUNT))).alias(f"{c}_spared") for c in ("toxic", "ordinary")))

    def back(c: str) -> Column:
        return F.when(F.col(f"{c}_total") > 0, F.col(f"{c}_spared") / F.col(f"{c}_total")).otherwise(1.0)

    def probability(c: str) -> Column:
        own = F.when(F.col(c) > TEXT_DISCOUNT, (F.col(c) - TEXT_DISCOUNT) / F.col(f"{c}_total")).otherwise(0.0)
        return own + back(c) * F.col("p")

    seen = (grams.join(contexts, "context").withColumn("rest", F.expr("substring(gram, 2)"))
            .join(shared_probabilities(grams), "rest")
            .select(F.xxhash64("gram").alias("key"), F.log(probability("toxic") / probability("ordinary")).alias("ratio")))
    unseen = contexts.select(F.xxhash64(F.concat("context", F.lit("?"))).alias("key"), F.log(back("toxic") / back("ordinary")).alias("ratio"))
    return seen.unionAll(unseen)


class WordRatios:
    """Log-likelihood ratios of words under a letter model, each computed once."""

    def __init__(self, keys: np.ndarray, ratios: np.ndarray, order: int):
        self.keys, self.ratios, self.order, self.known = keys, ratios, order, {}

    def _look_up(self, grams: list[str]) -> tuple[np.ndarray, np.ndarray]:
        wanted = np.fromiter((xxhash.xxh64_intdigest(g, 42) for g in grams), np.uint64, len(grams)).view(np.int64)
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return self.keys[at] == wanted, self.ratios[at]

    def learn(self, new: list[str]) -> None:
        if not len(self.keys):
            self.known.update(dict.fromkeys(new, 0.0))
            return
        grams = [m[max(k - self.order, 0):k] for m in (f"^{w}$" for w in new) for k in range(2, len(m) + 1)]
        found, ratios = self._look_up(grams)
        missing = np.flatnonzero(~found)
        seen, backed_off = self._look_up([grams[k][:-1] + "?" for k in missing])
        ratios[missing] = np.where(seen, backed_off, 0.0)
        ends = np.cumsum([len(w) + 1 for w in new])
        self.known.update(zip(new, np.add.reduceat(ratios, np.append(0, ends[:-1])).tolist()))

    def excess(self, text: str | None) -> float:
        """How much likelier the words of ``text`` are as a toxic text than as
        an ordinary one: the mean difference of their log-likelihoods, 0
        without words, on a logarithmic scale."""
        own = words(text)
        if not own:
            return float(np.log(1.1))
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = [w for w in dict.fromkeys(own) if w not in self.known]
        if new:
            self.learn(new)
        ratios = np.fromiter(map(self.known.__getitem__, own), np.float64, len(own))
        # The difference is above log(1 - TOXIC_SHARE), so the logarithm exists.
        return float(np.log(np.log1p(TOXIC_SHARE * np.expm1(np.minimum(ratios, 500))).mean() / TOXIC_SHARE + 1.1))


def logistic_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the logistic regression of ``y`` on ``x``, by
    Newton's method.  One toxic and one ordinary text in the middle are added,
    so the curve also exists for few labels or a single class."""
    scale = max(float(np.std(x)), 1e-9) if len(x) else 1.0
    middle = float(np.mean(x)) if len(x) else 0.0
    x, y = np.append((x - middle) / scale, [0.0, 0.0]), np.append(y, [0.0, 1.0])
    design, w, ridge = np.stack([x, np.ones(len(x))]), np.zeros(2), np.diag([1e-3, 0.0])

    def loss(w: np.ndarray) -> float:
        z = w @ design
        return float(np.logaddexp(0, z).sum() - z @ y + w @ ridge @ w / 2)

    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(w @ design, -500, 500)))
        step = np.linalg.solve((design * np.maximum(p * (1 - p), 1e-9)) @ design.T + ridge, design @ (p - y) + ridge @ w)
        size = 1.0
        while loss(w - size * step) > loss(w) and size > 1e-6:
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-8:
            break
    return w[0] / scale, w[1] - w[0] * middle / scale


def toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, order: int = ORDER) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``score``, the probability that the
    text is toxic, and ``predicted``, 1 from a half on.

    ``labels(doc_id, toxic)`` marks some of the documents with 0 or 1; rows
    with a NULL in either column are left out, and of more than
    ``max_labelled`` those with the lowest hash of their id teach the models.
    A quarter of them places the logistic curve, the others are counted.

    Only ``text`` enters a score.  A NULL or empty text gets that of a text
    that speaks neither way; repeated rows come back as often as they occur;
    long texts are scored whole.  Without labels every score is 0.5."""
    spark = docs.sparkSession
    by_hash = F.xxhash64(F.col("doc_id").cast("string"))
    chosen = (labels.select("doc_id", "toxic").where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
              .orderBy(by_hash, "toxic").limit(max_labelled))
    taught = written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                     .select("text", "toxic", (F.pmod(by_hash, F.lit(4)) == 0).alias("placing")), "labelled-texts")
    model = letter_model(word_texts(taught.where(~F.col("placing"))), order).toArrow()
    keys, ratios = (model.column(c).to_numpy() for c in ("key", "ratio"))
    by_key = np.argsort(keys, kind="stable")
    sent = spark.sparkContext.broadcast((keys[by_key], ratios[by_key].astype(np.float32), order))

    @F.arrow_udf("double")
    def excess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = WordRatios(*sent.value)
        for texts in batches:
            yield pa.array([model.excess(t.as_py()) for t in texts], pa.float64())

    placing = taught.where("placing").select(excess("text").alias("x"), "toxic").toArrow()
    slope, intercept = logistic_curve(*(placing.column(c).to_numpy().astype(float) for c in ("x", "toxic")))
    score = 1 / (1 + F.exp(-(F.col("x") * float(slope) + float(intercept))))
    return (docs.select("doc_id", excess("text").alias("x")).select("doc_id", score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of the documents of a data folder.  A fifth of all ids
    (``held_out``) teaches nothing, to measure the accuracy on."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = toxicity(read(spark, root, "documents"), read(spark, root, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
