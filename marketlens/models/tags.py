"""Topic tag classifier for support messages, trained on messages that are already tagged.

The model is complement naive Bayes (Rennie et al., ICML 2003) over hashed unigrams and bigrams.
Training is a single counting pass, and the model size is independent of the number of messages.
It needs no vocabulary or stop-word lists, so it is language-agnostic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_max,
    col,
    concat,
    concat_ws,
    exp,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    size,
    sqrt,
    transform,
    zip_with,
)

from marketlens.plans.messages.inbox import decode_text

HASH_BUCKETS = 1 << 16
SMOOTHING = 0.5


@dataclass(frozen=True)
class TagModel:
    """A fitted classifier and the tag for each of its label indices."""

    classifier: NaiveBayesModel
    tags: list[str]

    def suggest(self, messages: DataFrame) -> DataFrame:
        """Add ``predicted_tag`` and its probability, ``confidence``, based only on the text.

        Naive Bayes treats overlapping terms as independent, which makes it overconfident, so the
        scores are divided by the square root of the term count before the softmax.
        """
        predictions = self.classifier.transform(_with_features(messages))
        scores = col("scores")
        temperature = sqrt(greatest(size("terms"), lit(1)))
        exp_scores = transform(
            scores, lambda score: exp((score - array_max(scores)) / temperature)
        )
        return predictions.withColumn(
            "scores", vector_to_array("rawPrediction")
        ).select(
            *messages.columns,
            lit(self.tags)[col("prediction").cast("int")].alias("predicted_tag"),
            (1 / aggregate(exp_scores, lit(0.0), lambda acc, x: acc + x)).alias(
                "confidence"
            ),
        )


def train_tag_model(tagged_messages: DataFrame) -> TagModel | None:
    """Fit the model on messages that all have a ``tag_name``, or return None if there are none."""
    label_indexer = StringIndexer(inputCol="tag_name", outputCol="label").fit(
        tagged_messages
    )
    tags = list(label_indexer.labelsArray[0])
    if not tags:
        return None
    train_df = label_indexer.transform(_with_features(tagged_messages))
    return TagModel(
        NaiveBayes(modelType="complement", smoothing=SMOOTHING).fit(train_df), tags
    )


def _with_features(messages: DataFrame) -> DataFrame:
    text = lower(concat_ws(" ", decode_text("subject"), decode_text("message_content")))
    words = col("words")
    next_words = F.slice(words, 2, size(words))
    bigrams = array_compact(
        zip_with(words, next_words, lambda a, b: concat(a, lit(" "), b))
    )
    tokenized_df = messages.withColumn(
        "words", regexp_extract_all(text, lit(r"\p{L}+"), 0)
    )
    # Deduplicate terms per message so that a long quoted thread can't dominate the features.
    terms = array_distinct(concat(words, bigrams))
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=HASH_BUCKETS
    )
    return hashing_tf.transform(tokenized_df.withColumn("terms", terms))
