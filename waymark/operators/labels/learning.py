"""A statistical tagger that learns word roles from labels the register has already tagged.

The model is a table of role counts per context feature, so training is one aggregation and
prediction one join. Each feature votes with its role distribution, weighted more heavily when
it has higher support and a lower error rate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.execution import spread
from waymark.functions.lexical import is_article, is_reserved
from waymark.functions.similarity import round_score
from waymark.operators.dictionary.entries import tagged_words, explode_word_positions
from waymark.operators.ranking import top_n_per_group

_POSITION_KEYS = ["entry", "word_no", "word"]

# Context features and their input columns. A shape is the word itself for articles, otherwise a class code.
FEATURES = {
    "word": ("word",),
    "word at place": ("word", "is_first", "is_last"),
    "word in shapes": ("word", "shape_before", "shape_after"),
    "word pair before": ("before", "word", "is_last"),
    "word pair after": ("word", "after", "is_first"),
    "word before": ("before", "shape", "shape_after"),
    "word after": ("shape_before", "shape", "after"),
    "shapes": ("shape_before", "shape", "shape_after"),
    "wide shapes": (
        "shape_two_before",
        "shape_before",
        "shape",
        "shape_after",
        "shape_two_after",
    ),
}


def train_tagger(tagged_labels: DataFrame) -> DataFrame:
    """Train the model: a count (``uses``) and weight (``vote``) per ``feature``, ``value`` and ``role``."""
    features = _extract_features(tagged_words(spread(tagged_labels, "entry")))
    counts = features.groupBy("feature", "value", "role").agg(
        F.expr("count(*) AS uses")
    )
    feature_window = Window.partitionBy("feature", "value")
    total = F.sum("uses").over(feature_window)
    error_rate = (total - F.max("uses").over(feature_window) + 0.5) / (total + 1)
    return counts.withColumn("vote", F.col("uses") / total / F.sqrt(error_rate))


def predict_roles(labels: DataFrame, model: DataFrame) -> DataFrame:
    """Return the ``predicted_role`` of every word in distinct labels, based only on their ``words``.

    ``baseline_role`` is the word's most frequent role in training, which the model should outperform.
    """
    features = _extract_features(
        explode_word_positions(spread(labels.select("entry", "words"), "entry"))
    )
    votes = (
        features.join(model, ["feature", "value"], "left")
        .groupBy(*_POSITION_KEYS, F.expr("coalesce(role, 'N') AS role"))
        .agg(
            F.expr("sum(vote) AS vote"),
            F.expr("sum(if(feature = 'word', uses, NULL)) AS uses"),
        )
    )
    most_frequent_role = F.expr(
        "min_by(role, if(uses IS NULL, NULL, struct(-uses, role)))"
    )
    baseline = F.coalesce(
        most_frequent_role.over(Window.partitionBy(_POSITION_KEYS)), F.lit("N")
    )
    candidates = votes.withColumns(
        {"baseline_role": baseline, "vote": round_score("vote")}
    )
    predictions = top_n_per_group(candidates, _POSITION_KEYS, [F.desc("vote"), "role"])
    return predictions.selectExpr(
        *_POSITION_KEYS, "baseline_role", "role AS predicted_role"
    )


def accuracy_by_role(predictions: DataFrame) -> DataFrame:
    """Compute model and baseline accuracy per ``true_role``."""
    return predictions.groupBy("true_role").agg(
        F.expr("count(*) AS words"),
        F.expr("avg(int(predicted_role = true_role)) AS accuracy"),
        F.expr("avg(int(baseline_role = true_role)) AS baseline_accuracy"),
    )


def _word_shape(word: Column) -> Column:
    return (
        F.when(word.isNull(), "-")
        .when(is_article(word), word)
        .when(word.rlike("[0-9]"), "9")
        .when(word.rlike("^[IVX]+$"), "x")
        .when(is_reserved(word), "e")
        .otherwise("w")
    )


def _extract_features(word_positions: DataFrame) -> DataFrame:
    offsets = {"_two_before": -2, "_before": -1, "": 0, "_after": 1, "_two_after": 2}
    context_words = {
        suffix: F.expr(f"get(words, word_no - 1 + {offset})")
        for suffix, offset in offsets.items()
    }
    with_context = word_positions.withColumns(
        {
            "before": context_words["_before"],
            "after": context_words["_after"],
            "is_first": F.expr("string(word_no = 1)"),
            "is_last": F.expr("string(word_no = size(words))"),
            **{
                f"shape{suffix}": _word_shape(word)
                for suffix, word in context_words.items()
            },
        }
    )
    stack_args = ", ".join(
        f"'{name}', concat_ws(' ', {', '.join(columns)})"
        for name, columns in FEATURES.items()
    )
    return with_context.selectExpr(
        "*", f"stack({len(FEATURES)}, {stack_args}) AS (feature, value)"
    )
