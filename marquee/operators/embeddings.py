"""Review embedding vectors per film: pooling and a centred PCA reduction."""

from __future__ import annotations

from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources import io


def pool_embeddings(vectors: DataFrame, films: DataFrame, key: str = "tconst", col: str = "embedding"
                    ) -> DataFrame:
    """Per film: element-wise mean and sum of its review vectors and their count;
    zero vectors for films without any.  Aggregation is MLlib's ``Summarizer``,
    which keeps one running vector per film and task."""
    vec = vectors.select(key, array_to_vector(F.col(col).cast("array<double>")).alias("_v"))
    pooled = vec.groupBy(key).agg(Summarizer.metrics("mean", "sum", "count").summary(F.col("_v")).alias("s"))
    # Stored, as the vectors' width is read from the pooled rows too.
    pooled = io.cut_lineage(pooled.select(key, vector_to_array("s.mean").alias("mean_embedding"),
                                          vector_to_array("s.sum").alias("sum_embedding"),
                                          F.col("s.count").alias("review_count")))
    width = pooled.select(F.max(F.size("mean_embedding"))).scalar()
    zeros = F.array_repeat(F.lit(0.0), width.cast("int"))
    out = films.select(key).distinct().join(pooled, key, "left")
    return out.select(key, F.coalesce("mean_embedding", zeros).alias("mean_embedding"),
                      F.coalesce("sum_embedding", zeros).alias("sum_embedding"),
                      F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"))


def reduce_embeddings(df: DataFrame, key: str = "tconst", col: str = "mean_embedding", k: int = 32,
                      prefix: str = "pc_") -> DataFrame:
    """Project each row's vector onto ``k`` centred principal components.

    Uses min(k, rows, width) components, fixes each component's sign so its
    largest loading is positive, and pads with zeros to ``k`` columns.  Only the
    component matrix (width x k) reaches the Spark driver.  The vectors are
    stored first, since fitting reads them several times.
    """
    vec = io.cut_lineage(df.select(key, array_to_vector(F.col(col).cast("array<double>")).alias("_v")))
    centred = StandardScaler(withMean=True, withStd=False, inputCol="_v", outputCol="_c").fit(vec).transform(vec)
    n = centred.count()
    width = len(centred.select("_v").first()["_v"]) if n else 0
    m = max(0, min(k, n, width))
    if m == 0:
        return vec.select(key, *[F.lit(0.0).alias(f"{prefix}{i + 1}") for i in range(k)])
    model = PCA(k=m, inputCol="_c", outputCol="_p").fit(centred)
    pc = model.pc.toArray()
    signs = [1.0 if pc[abs(pc[:, j]).argmax(), j] >= 0 else -1.0 for j in range(m)]
    out = model.transform(centred).select(key, vector_to_array("_p").alias("_a"))
    cols = [(F.col("_a")[j] * signs[j]).alias(f"{prefix}{j + 1}") for j in range(m)]
    cols += [F.lit(0.0).alias(f"{prefix}{j + 1}") for j in range(m, k)]
    return out.select(key, *cols)
