"""Retrieval jobs over the document corpus, the benchmark queries and the embedding table."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import project
from ..operators import retrieval as rt
from ..sources.tables import read_table

# The same white-space class as the Spark tokenizer, for the SQL statements below.
SQL_WHITE_SPACE = r"[\t\n\x0B\f\r\x{85}\p{Z}]+"


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents", ["doc_id", "text"])


DOCUMENT_CHUNKS_SQL = f"""WITH w AS (SELECT doc_id, list_filter(regexp_split_to_array(text, '{SQL_WHITE_SPACE}'), lambda x: x <> '') AS ws
  FROM documents),
c AS (SELECT doc_id, ws, unnest(range(0, CAST(ceil(len(ws) / 450) AS BIGINT))) AS i FROM w WHERE len(ws) > 0)
SELECT substr(md5(CAST(doc_id AS VARCHAR) || '_chunk_' || CAST(i AS VARCHAR)), 1, 16) AS chunk_id, doc_id,
  CAST(i AS INTEGER) AS chunk_index, array_to_string(ws[i * 450 + 1 : i * 450 + 500], ' ') AS text,
  CAST(len(ws[i * 450 + 1 : i * 450 + 500]) AS INTEGER) AS n_words FROM c"""


def document_chunks(spark: SparkSession, root: str, size: int = 500, overlap: int = 50) -> DataFrame:
    """Overlapping word chunks of every document with stable chunk ids."""
    return rt.chunk_words(_docs(spark, root), "doc_id", "text", size, overlap)


BM25_SEARCH_SQL = f"""WITH d AS (SELECT doc_id, list_filter(regexp_split_to_array(text, '{SQL_WHITE_SPACE}'), lambda x: x <> '') AS ws FROM documents),
st AS (SELECT count(*) AS n, avg(len(ws)) AS avgdl FROM d),
tf AS (SELECT doc_id, t AS term, count(*) AS tf FROM (SELECT doc_id, unnest(ws) AS t FROM d) GROUP BY 1, 2),
dl AS (SELECT doc_id, len(ws) AS dl FROM d),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY 1),
q AS (SELECT item_id, t AS term, count(*) AS qtf FROM (SELECT item_id,
        unnest(list_filter(regexp_split_to_array(text, '{SQL_WHITE_SPACE}'), lambda x: x <> '')) AS t FROM benchmark) GROUP BY 1, 2),
s AS (SELECT q.item_id, tf.doc_id, sum(q.qtf * ln((st.n - df.df + 0.5) / (df.df + 0.5) + 1) * tf.tf * 2.5
        / (tf.tf + 1.5 * (1 - 0.75 + 0.75 * dl.dl / st.avgdl))) AS score
      FROM q JOIN df USING (term) JOIN tf USING (term) JOIN dl USING (doc_id), st GROUP BY 1, 2)
SELECT item_id, CAST(rank AS INTEGER) AS rank, doc_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY round(score, 9) DESC, doc_id) AS rank FROM s WHERE score > 0)
WHERE rank <= 5"""


def bm25_search(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Top-k documents per benchmark query by Okapi BM25 (k1 = 1.5, b = 0.75)."""
    queries = read_table(spark, root, "benchmark", ["item_id", "text"])
    return rt.bm25_search(_docs(spark, root), queries, "doc_id", "item_id", k)


def context_rerank(spark: SparkSession, root: str, candidates: int = 10, k: int = 3) -> DataFrame:
    """For each benchmark query: the BM25 candidates re-scored by the share of distinct query
    words they contain (BM25 breaking ties), the best three joined into one numbered context."""
    docs = _docs(spark, root)
    queries = read_table(spark, root, "benchmark", ["item_id", "text"])
    hits = rt.bm25_search(docs, queries, "doc_id", "item_id", candidates)
    qwords = queries.select("item_id", F.array_distinct(rt.words(F.col("text"))).alias("_q"))
    dwords = docs.select("doc_id", F.array_distinct(rt.words(F.col("text"))).alias("_d"), "text")
    staged = hits.join(qwords, "item_id").join(dwords, "doc_id")
    coverage = F.size(F.array_intersect("_q", "_d")) / F.greatest(F.size("_q"), F.lit(1))
    return rt.rerank_context(staged, "item_id", "doc_id", coverage + F.col("score") * 1e-6, "text", k)


def semantic_chunks(spark: SparkSession, root: str, threshold: float = 0.1) -> DataFrame:
    """Sentence chunks that break where consecutive sentences stop sharing words."""
    return rt.chunk_semantic(_docs(spark, root), "doc_id", "text", threshold)


def _stats_sql() -> str:
    v = "CAST(embedding AS DOUBLE[])"
    return f"""WITH e AS (SELECT vec_id, {v} AS v, list_sort({v}) AS s, len(embedding) AS n FROM embeddings)
SELECT vec_id, list_min(v) AS min, list_max(v) AS max,
  CAST(list_position(v, list_min(v)) - 1 AS INTEGER) AS argmin, CAST(list_position(v, list_max(v)) - 1 AS INTEGER) AS argmax,
  list_max(v) - list_min(v) AS value_range, list_sum(v) / n AS mean,
  list_sum(list_transform(v, lambda x: (x - list_sum(v) / n) * (x - list_sum(v) / n))) / n AS variance,
  (s[CAST(floor((n - 1) / 2) AS BIGINT) + 1] + s[CAST(ceil((n - 1) / 2) AS BIGINT) + 1]) / 2 AS median,
  s[CAST(floor(0.9 * (n - 1)) AS BIGINT) + 1] + (0.9 * (n - 1) - floor(0.9 * (n - 1)))
    * (s[least(CAST(floor(0.9 * (n - 1)) AS BIGINT) + 2, n)] - s[CAST(floor(0.9 * (n - 1)) AS BIGINT) + 1]) AS p90,
  sqrt(list_sum(list_transform(v, lambda x: x * x))) AS norm
FROM e"""


EMBEDDING_STATS_SQL = _stats_sql()


def embedding_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-vector statistics of the embedding arrays."""
    return rt.array_stats(read_table(spark, root, "embeddings", ["vec_id", "embedding"]), "vec_id", "embedding")


EMBEDDING_AXIS_STATS_SQL = """WITH c AS (SELECT vec_id, CAST(unnest(range(0, len(embedding))) AS INTEGER) AS dim,
  unnest(CAST(embedding AS DOUBLE[])) AS x FROM embeddings)
SELECT dim, min(x) AS min, max(x) AS max, max(x) - min(x) AS value_range, arg_max(vec_id, (x, -vec_id)) AS argmax_vec_id
FROM c GROUP BY dim"""


def embedding_axis_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per dimension down all vectors: min, max, range and the vector holding the maximum."""
    return rt.axis_stats(read_table(spark, root, "embeddings", ["vec_id", "embedding"]), "vec_id", "embedding")


def text_shape_features(text):
    """Shape signals of a text: share of symbol characters, share of pipe separators,
    sentence marks per word, mean word length and share of capitalised words."""
    n = F.greatest(F.length(text), F.lit(1))
    toks = rt.words(text)
    n_words = F.greatest(F.size(toks), F.lit(1))

    def share(pattern: str):
        return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))) / n

    return [share(r"[#$%&*@^~]").alias("symbol_share"), share(r"[|]").alias("pipe_share"),
            ((F.length(text) - F.length(F.regexp_replace(text, r"[.!?]", ""))) / n_words).alias("marks_per_word"),
            (F.aggregate(toks, F.lit(0), lambda acc, w: acc + F.length(w)) / n_words).alias("mean_word_length"),
            (F.size(F.filter(toks, lambda w: w.rlike("^[A-Z]"))) / n_words).alias("capital_share")]


SHAPE_FEATURES = ["symbol_share", "pipe_share", "marks_per_word", "mean_word_length", "capital_share"]


def document_classifier(spark: SparkSession, root: str, prefix_chars: int = 512) -> DataFrame:
    """Quality classifier on the opening characters of each document: hashed TF-IDF of
    white-space tokens plus text-shape signals, logistic regression with class weights,
    trained on labelled documents outside the evaluation hold-out (doc_id divisible by
    5); every document gets a label and the probability of good quality."""
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    docs = read_table(spark, root, "documents", ["doc_id", "text"]).withColumn(
        "opening", F.coalesce(F.substring("text", 1, prefix_chars), F.lit("")))
    docs = docs.select("doc_id", "opening", *text_shape_features(F.col("opening")))
    labels = read_table(spark, root, "labels", ["doc_id", "quality"])
    train = docs.join(labels.filter(F.col("quality").isNotNull()), "doc_id").filter(
        F.pmod("doc_id", F.lit(5)) != 0).withColumn(
        "label", F.col("quality").cast("double"))
    share = train.agg(F.avg("label")).first()[0] or 0.5
    train = train.withColumn("weight", F.when(F.col("label") == 1, 0.5 / share).otherwise(0.5 / (1 - share)))
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="opening", outputCol="tokens", pattern=r"(?U)\s+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 16),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
        VectorAssembler(inputCols=SHAPE_FEATURES, outputCol="shape_raw"),
        StandardScaler(inputCol="shape_raw", outputCol="shape", withMean=True, withStd=True),
        VectorAssembler(inputCols=["tfidf", "shape"], outputCol="features"),
        LogisticRegression(maxIter=100, regParam=0.01, weightCol="weight")])
    model = pipeline.fit(train)
    scored = model.transform(docs)
    p = vector_to_array("probability")[1]
    return scored.select("doc_id", (p >= 0.5).cast("int").alias("predicted_quality"), p.alias("score"))


def document_structured_chunks(spark: SparkSession, root: str, max_chars: int = 1000) -> DataFrame:
    """Documents split on paragraph, line, sentence and word boundaries under a character
    budget, for retrieval units that follow the text's own structure."""
    return rt.chunk_structured(_docs(spark, root), "doc_id", "text", max_chars)


EMBEDDING_PROJECTION_SQL = """WITH e AS (SELECT row_number() OVER () AS n, vec_id, label, CAST(embedding AS DOUBLE[]) AS v FROM embeddings),
c AS (SELECT n, vec_id, label, unnest(range(1, len(v) + 1)) AS i, unnest(v) AS x FROM e),
m AS (SELECT label, i, avg(x) AS w FROM c WHERE label IS NOT NULL GROUP BY 1, 2),
p AS (SELECT n, m.label, sum(coalesce(x * w, 0)) AS y FROM c JOIN m USING (i) GROUP BY 1, 2)
SELECT any_value(vec_id) AS vec_id, CASE WHEN any_value(v) IS NOT NULL THEN list(y ORDER BY p.label) END AS projection
FROM e LEFT JOIN p USING (n) GROUP BY n"""


def embedding_projection(spark: SparkSession, root: str, matrix: list[list[float]] | None = None) -> DataFrame:
    """Every embedding times a small matrix, given as a list of columns; by default one column per
    label, the mean of its embeddings, in the order of the labels."""
    vectors = read_table(spark, root, "embeddings", ["vec_id", "label", "embedding"])
    if matrix is None:
        means = rt.class_centroids(vectors.filter(F.col("label").isNotNull()), "label", "embedding")
        columns = means.agg(F.transform(F.sort_array(F.collect_list(F.struct("label", "centroid"))), lambda c: c["centroid"]).alias("_columns"))
    else:
        columns = spark.createDataFrame([(matrix,)], "_columns array<array<double>>")
    return vectors.crossJoin(F.broadcast(columns)).select("vec_id", project("embedding", "_columns").alias("projection"))
