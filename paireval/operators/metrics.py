"""Classification metrics per group of scored rows.

Every metric derives from one aggregate: per group, the k x k confusion counts
as k*k conditional counts in a single pass (partial aggregation, no join against
a label grid), plus the summed log loss. Dense matrices, per-class scores,
averages, distributions and top confusions are then arithmetic on that one row
per group, unpivoted where a long form is wanted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paireval.functions.labels import LABEL_NAMES
from paireval.functions.logits import argmax, gold_loss

GROUP = ["run_id", "step", "split"]


def _cell(i: int, j: int) -> str:
    return f"c{i}_{j}"


def class_counts(scored: DataFrame, group: list = GROUP, k: int = len(LABEL_NAMES), with_loss: bool = True) -> DataFrame:
    """Per group: n, the k*k confusion cells c<gold>_<pred>, and (with_loss) the summed gold loss."""
    cells = [
        F.count_if((F.col("gold") == i) & (F.col("pred") == j)).alias(_cell(i, j)) for i in range(k) for j in range(k)
    ]
    loss = [F.sum(gold_loss(F.col("logits"), F.col("gold"), k)).alias("loss_sum")] if with_loss else []
    return scored.groupBy(*group).agg(F.count("*").alias("n"), *cells, *loss)


def _support(c: int, k: int):
    return sum((F.col(_cell(c, j)) for j in range(1, k)), F.col(_cell(c, 0)))


def _predicted(c: int, k: int):
    return sum((F.col(_cell(i, c)) for i in range(1, k)), F.col(_cell(0, c)))


def _correct(k: int):
    return sum((F.col(_cell(i, i)) for i in range(1, k)), F.col(_cell(0, 0)))


def _ratio(num, den):
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def _class_scores(c: int, k: int):
    tp = F.col(_cell(c, c))
    support, predicted = _support(c, k), _predicted(c, k)
    return {
        "precision": _ratio(tp, predicted),
        "recall": _ratio(tp, support),
        "f1": _ratio(2 * tp, support + predicted),
        "support": support,
        "predicted": predicted,
    }


def accuracy(counts: DataFrame, group: list = GROUP, k: int = len(LABEL_NAMES)) -> DataFrame:
    """n_examples and accuracy in percent, full precision."""
    return counts.select(
        *group, F.col("n").alias("n_examples"), (100.0 * _correct(k) / F.col("n")).alias("accuracy")
    )


def confusion_matrix(counts: DataFrame, group: list = GROUP, k: int = len(LABEL_NAMES)) -> DataFrame:
    """Dense k x k cells (gold, pred, n), zeros included."""
    cells = F.array(
        *[
            F.struct(F.lit(i).alias("gold"), F.lit(j).alias("pred"), F.col(_cell(i, j)).alias("n"))
            for i in range(k)
            for j in range(k)
        ]
    )
    return counts.select(*group, F.inline(cells))


def per_class_metrics(counts: DataFrame, group: list = GROUP, names: list = LABEL_NAMES) -> DataFrame:
    """Precision, recall, F1 and support per class; a zero denominator gives 0."""
    k = len(names)
    rows = []
    for c in range(k):
        s = _class_scores(c, k)
        rows.append(
            F.struct(
                F.lit(c).alias("label"),
                F.lit(names[c]).alias("label_name"),
                s["precision"].alias("precision"),
                s["recall"].alias("recall"),
                s["f1"].alias("f1"),
                s["support"].alias("support"),
            )
        )
    return counts.select(*group, F.inline(F.array(*rows)))


def _averages(k: int):
    scores = [_class_scores(c, k) for c in range(k)]
    seen = [(s["support"] + s["predicted"] > 0).cast("int") for s in scores]
    n_seen = sum(seen[1:], seen[0])
    total = sum((s["support"] for s in scores[1:]), scores[0]["support"])
    out = {}
    for metric in ("precision", "recall", "f1"):
        macro = sum((s[metric] * w for s, w in zip(scores[1:], seen[1:])), scores[0][metric] * seen[0])
        weighted = sum((s[metric] * s["support"] for s in scores[1:]), scores[0][metric] * scores[0]["support"])
        out[("macro", metric)] = _ratio(macro, n_seen)
        out[("weighted", metric)] = _ratio(weighted, total)
    return out, total


def averaged_metrics(counts: DataFrame, group: list = GROUP, k: int = len(LABEL_NAMES)) -> DataFrame:
    """Macro (over classes seen in gold or pred) and support-weighted averages."""
    avgs, total = _averages(k)
    rows = [
        F.struct(
            F.lit(kind).alias("average"),
            avgs[(kind, "precision")].alias("precision"),
            avgs[(kind, "recall")].alias("recall"),
            avgs[(kind, "f1")].alias("f1"),
            total.alias("support"),
        )
        for kind in ("macro", "weighted")
    ]
    return counts.select(*group, F.inline(F.array(*rows)))


def macro_f1(k: int = len(LABEL_NAMES)):
    """Column: macro F1 over the classes seen in gold or pred of a counts row."""
    avgs, _ = _averages(k)
    return avgs[("macro", "f1")]


def prediction_distribution(counts: DataFrame, group: list = GROUP, k: int = len(LABEL_NAMES)) -> DataFrame:
    """Gold and predicted counts per class side by side."""
    rows = [
        F.struct(F.lit(c).alias("label"), _support(c, k).alias("n_gold"), _predicted(c, k).alias("n_pred"))
        for c in range(k)
    ]
    return counts.select(*group, F.inline(F.array(*rows)))


def log_loss(counts: DataFrame, group: list = GROUP) -> DataFrame:
    """Mean cross-entropy of the gold class."""
    return counts.select(*group, F.col("n").alias("n_examples"), (F.col("loss_sum") / F.col("n")).alias("log_loss"))


def accuracy_margin(counts: DataFrame, group: list = GROUP, k: int = len(LABEL_NAMES), z: float = 1.96) -> DataFrame:
    """Normal-approximation margin of each accuracy, in points, with its interval."""
    acc = accuracy(counts, group, k)
    p = F.col("accuracy") / 100.0
    margin = 100.0 * z * F.sqrt(p * (1 - p) / F.col("n_examples"))
    return acc.select(
        *group,
        "n_examples",
        "accuracy",
        margin.alias("margin"),
        (F.col("accuracy") - margin).alias("low"),
        (F.col("accuracy") + margin).alias("high"),
    )


def top_confusions(counts: DataFrame, group: list = GROUP, k: int = len(LABEL_NAMES), top: int = 3) -> DataFrame:
    """The `top` largest off-diagonal cells per group, with the gold class's support.

    Ranked by n descending, then gold, then pred; ranking happens inside each
    group's row, so it needs no window over the groups.
    """
    cells = [
        F.struct(
            (-F.col(_cell(i, j))).alias("order"),
            F.lit(i).alias("gold"),
            F.lit(j).alias("pred"),
            F.col(_cell(i, j)).alias("n"),
            _support(i, k).alias("support"),
        )
        for i in range(k)
        for j in range(k)
        if i != j
    ]
    ranked = F.slice(F.array_sort(F.filter(F.array(*cells), lambda c: c["n"] > 0)), 1, top)
    exploded = counts.select(*group, F.posexplode(ranked).alias("pos", "cell"))
    return exploded.select(
        *group,
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("cell.gold").alias("gold"),
        F.col("cell.pred").alias("pred"),
        F.col("cell.n").alias("n"),
        F.col("cell.support").alias("support"),
        (F.col("cell.n") / F.col("cell.support")).alias("share"),
    )


def collapsed_runs(
    predictions: DataFrame, share: float = 0.9, group: list = GROUP, k: int = len(LABEL_NAMES)
) -> DataFrame:
    """Groups whose most predicted class covers at least `share` of their rows.

    Distinct prediction rows, no gold needed; the smallest label wins a tie.
    """
    rows = predictions.select(*group, "example_id", "logits").dropDuplicates([*group, "example_id"])
    pred = argmax(F.col("logits"))
    counts = rows.groupBy(*group).agg(
        F.count("*").alias("n_rows"), *[F.count_if(pred == c).alias(f"p{c}") for c in range(k)]
    )
    best = F.array_sort(F.array(*[F.struct((-F.col(f"p{c}")).alias("o"), F.lit(c).alias("label")) for c in range(k)]))
    top = F.element_at(best, 1)
    out = counts.select(
        *group,
        top["label"].cast("int").alias("top_label"),
        ((-top["o"]) / F.col("n_rows")).alias("top_share"),
        "n_rows",
    )
    return out.filter(F.col("top_share") >= share)


def metrics_summary(counts: DataFrame, group: list = GROUP, names: list = LABEL_NAMES) -> DataFrame:
    """One row per group: n_examples, accuracy (percent), macro F1, the per-class
    report as an array of structs and the dense confusion matrix (rows gold)."""
    k = len(names)
    report = []
    for c in range(k):
        s = _class_scores(c, k)
        report.append(
            F.struct(
                F.lit(c).alias("label"),
                F.lit(names[c]).alias("label_name"),
                s["precision"].alias("precision"),
                s["recall"].alias("recall"),
                s["f1"].alias("f1"),
                s["support"].alias("support"),
            )
        )
    matrix = F.array(*[F.array(*[F.col(_cell(i, j)) for j in range(k)]) for i in range(k)])
    return counts.select(
        *group,
        F.col("n").alias("n_examples"),
        (100.0 * _correct(k) / F.col("n")).alias("accuracy"),
        macro_f1(k).alias("macro_f1"),
        F.array(*report).alias("per_class"),
        matrix.alias("confusion"),
    )


def calibration_error(scored: DataFrame, group: list = GROUP, bins: int = 10, k: int = len(LABEL_NAMES)) -> DataFrame:
    """Expected calibration error of the softmax confidence per group.

    Each scored row falls in one of `bins` equal-width bins of its confidence
    (the largest class probability, bin i holding (i/bins, (i+1)/bins]). ECE is
    the row-weighted mean over bins of |accuracy - mean confidence|; max_gap is
    the largest such gap. One aggregation per (group, bin), then one per group.
    """
    from paireval.functions.logits import softmax

    probs = softmax(F.col("logits"), k)
    confidence = F.array_max(probs)
    bin_id = F.greatest(F.ceil(confidence * bins) - 1, F.lit(0)).cast("int")
    rows = scored.select(
        *group, confidence.alias("confidence"), bin_id.alias("bin"), (F.col("gold") == F.col("pred")).cast("int").alias("hit")
    )
    per_bin = rows.groupBy(*group, "bin").agg(
        F.count("*").alias("n"), F.sum("hit").alias("hits"), F.sum("confidence").alias("conf_sum")
    )
    gap = F.abs(F.col("hits") / F.col("n") - F.col("conf_sum") / F.col("n"))
    return per_bin.groupBy(*group).agg(
        F.sum("n").alias("n_examples"),
        (F.sum(gap * F.col("n")) / F.sum("n")).alias("ece"),
        F.max(gap).alias("max_gap"),
    )


def accuracy_by(scored: DataFrame, attribute: str, group: list = GROUP) -> DataFrame:
    """n_examples and accuracy in percent per group and value of `attribute` (nulls kept as a group)."""
    hit = (F.col("gold") == F.col("pred")).cast("int")
    return scored.groupBy(*group, attribute).agg(
        F.count("*").alias("n_examples"), (100.0 * F.sum(hit) / F.count("*")).alias("accuracy")
    )
