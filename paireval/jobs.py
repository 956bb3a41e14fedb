"""Jobs over one data folder: each takes (spark, root) and returns a DataFrame.

`root` is a folder holding the project tables as `<name>.parquet`. Jobs that
must leave outputs behind write them under a folder of their own inside the
session's shared job folder (see `paireval.session.shared_dir`), keyed by the
data folder so runs over different folders never mix, unless `out_dir` is given.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paireval.operators import annotations as annotation_ops
from paireval.operators import checkpoints as checkpoint_ops
from paireval.operators import compare as compare_ops
from paireval.operators import difficulty as difficulty_ops
from paireval.operators import intervals as interval_ops
from paireval.operators import leakage as leakage_ops
from paireval.operators import metrics as metric_ops
from paireval.operators import near_copies as near_copy_ops
from paireval.operators import pairs as pair_ops
from paireval.operators import sampling as sampling_ops
from paireval.operators import scoring as scoring_ops
from paireval.operators import script as script_ops
from paireval.operators import training_log as log_ops
from paireval.plans import audit as audit_plan
from paireval.plans import evaluation as evaluation_plan
from paireval.plans import ingest as ingest_plan
from paireval.plans.outputs import read_parquet, write_parquet
from paireval.session import apply_job_settings, shared_dir
from paireval.sources.annotation import long_form, parse_delimited, parse_files, parse_json, parse_jsonl
from paireval.sources.tables import Tables


def _tables(spark: SparkSession, root: str) -> Tables:
    apply_job_settings(spark)
    return Tables(spark, root)


def job_dir(spark: SparkSession, root: str, job: str) -> str:
    """Output folder of `job` for data folder `root`."""
    tag = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return shared_dir(spark, "jobs", tag, job)


# ---- shared inputs -------------------------------------------------------


def native_accepted(t: Tables) -> DataFrame:
    """Canonical native records parsed from the annotation files."""
    accepted, _, _ = annotation_ops.native_records(parse_files(t.annotation_files()))
    return accepted


def scored(t: Tables, with_native: bool = True) -> DataFrame:
    """Scored prediction rows with gold from pairs and, optionally, native records."""
    gold = pair_ops.pairs_gold(t.pairs("pair_id", "label"))
    native = annotation_ops.native_gold(native_accepted(t)) if with_native else None
    return scoring_ops.scored_rows(t.predictions(), gold, native)


def scored_once(t: Tables, with_native: bool = True) -> DataFrame:
    """Scored test and native rows of one checkpoint per run."""
    return compare_ops.rows_of_one_checkpoint(scored(t, with_native), t.predictions())


def example_texts(t: Tables) -> DataFrame:
    """(split_kind, example_id, premise, hypothesis) for benchmark pairs (as delivered)
    and native records (canonical)."""
    pairs = t.pairs("pair_id", "premise", "hypothesis")
    bench = pairs.select(F.lit("benchmark").alias("split_kind"), F.col("pair_id").alias("example_id"), "premise", "hypothesis")
    native = native_accepted(t).select(
        F.lit("native").alias("split_kind"), F.col("record_id").alias("example_id"), "premise", "hypothesis"
    )
    return bench.unionByName(native)


def _native_raw_texts(t: Tables) -> DataFrame:
    # Native records with their texts as delivered, for the short-form outputs.
    raw = annotation_ops.raw_records(parse_files(t.annotation_files()))
    accepted = native_accepted(t).select("record_id")
    return raw.join(accepted, "record_id", "left_semi").select(
        F.lit("native").alias("split_kind"), F.col("record_id").alias("example_id"), "premise", "hypothesis"
    )


def counts(t: Tables) -> DataFrame:
    return metric_ops.class_counts(scored(t))


# ---- pairs: checks and profiles -----------------------------------------


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per dataset, split and class, zero counts included."""
    return pair_ops.label_distribution(_tables(spark, root).pairs("dataset_id", "split", "label"))


def split_size_check(spark: SparkSession, root: str) -> DataFrame:
    """Observed rows per dataset and split against the published size."""
    t = _tables(spark, root)
    return pair_ops.split_size_check(t.pairs("dataset_id", "split"), t.expected_sizes())


def validate_label_range(spark: SparkSession, root: str) -> DataFrame:
    """Distinct out-of-range or null labels per dataset and split."""
    return pair_ops.validate_label_range(_tables(spark, root).pairs("dataset_id", "split", "label"))


def find_empty_text(spark: SparkSession, root: str) -> DataFrame:
    """Pairs whose canonical premise or hypothesis is null or empty."""
    return pair_ops.find_empty_text(_tables(spark, root).pairs())


def normalise_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Canonical form of both texts of every delivered pair."""
    return pair_ops.normalise_pairs(_tables(spark, root).pairs())


def unique_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct canonical pairs per dataset and split."""
    return pair_ops.unique_pairs(_tables(spark, root).pairs())


def approx_unique_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct canonical pairs per dataset and split."""
    return pair_ops.approx_unique_pairs(_tables(spark, root).pairs())


def duplicate_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs repeated within a dataset split, with their rows and labels."""
    return pair_ops.duplicate_pairs(_tables(spark, root).pairs())


def label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs carrying different valid labels within a dataset."""
    return pair_ops.label_conflicts(_tables(spark, root).pairs())


def stack_text_fields(spark: SparkSession, root: str) -> DataFrame:
    """Premise and hypothesis stacked into one text column."""
    return pair_ops.stack_text_fields(_tables(spark, root).pairs("pair_id", "premise", "hypothesis"))


def seeded_sample(spark: SparkSession, root: str, n: int = 3000, seed: int = 42) -> DataFrame:
    """Repeatable sample of min(n, rows) pairs per dataset and split."""
    return sampling_ops.seeded_sample(_tables(spark, root).pairs("pair_id", "dataset_id", "split"), n, seed)


def head_subset(spark: SparkSession, root: str, n: int | None = 20000) -> DataFrame:
    """First n training rows per dataset by pair_id."""
    return sampling_ops.head_subset(_tables(spark, root).pairs(), n)


def script_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Share of letters in the dataset's script for each text of each pair."""
    t = _tables(spark, root)
    return script_ops.pair_script_ratios(t.pairs(), t.datasets())


def script_profile(spark: SparkSession, root: str, n: int = 3000, seed: int = 42, enforce: bool = False) -> DataFrame:
    """Script gate over a seeded sample per dataset and split; with `enforce`, raises when one fails."""
    t = _tables(spark, root)
    profile = script_ops.script_profile(t.pairs(), t.datasets(), n, seed)
    if enforce:
        script_ops.enforce_script(profile)
    return profile


def script_profile_full(spark: SparkSession, root: str) -> DataFrame:
    """Script gate over every row, with an approximate median."""
    t = _tables(spark, root)
    return script_ops.script_profile_full(t.pairs(), t.datasets())


# ---- leakage -------------------------------------------------------------


def _split_keys(t: Tables) -> DataFrame:
    return leakage_ops.split_keys(t.pairs(), native_accepted(t))


def split_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pairs shared by every two splits, native records included."""
    return leakage_ops.split_overlap(_split_keys(_tables(spark, root)))


def contamination_verdict(spark: SparkSession, root: str, enforce: bool = False, out_dir: str | None = None) -> DataFrame:
    """PASS or FAIL per dataset, written as a table; with `enforce`, raises ContaminationError on any FAIL."""
    keys = _split_keys(_tables(spark, root))
    path = f"{out_dir or job_dir(spark, root, 'contamination_verdict')}/verdicts"
    write_parquet(leakage_ops.contamination_verdict(keys, leakage_ops.split_overlap(keys)), path)
    verdicts = read_parquet(spark, path)
    if enforce:
        leakage_ops.enforce_verdicts(verdicts)
    return verdicts


def leaked_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Evaluation rows whose pair also appears in the dataset's train split."""
    return leakage_ops.leaked_pairs(_tables(spark, root).pairs())


def probe_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Native records matching each benchmark split by premise and by pair."""
    t = _tables(spark, root)
    return leakage_ops.probe_overlap(t.pairs(), native_accepted(t))


def near_copy_leaks(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Evaluation examples, native ones included, that are near copies of a training pair of their dataset."""
    t = _tables(spark, root)
    columns = ["dataset_id", "split", "example_id", "premise", "hypothesis"]
    pairs = t.pairs().withColumnRenamed("pair_id", "example_id").select(*columns)
    native = native_accepted(t).select(
        "dataset_id", F.lit(leakage_ops.NATIVE_SPLIT).alias("split"), F.col("record_id").alias("example_id"), "premise", "hypothesis"
    )
    known = F.col("split").isin("train", *leakage_ops.EVALUATION_SPLITS)
    out = out_dir or job_dir(spark, root, "near_copy_leaks")
    write_parquet(near_copy_ops.comparable_texts(pairs.filter(known).unionByName(native)), f"{out}/texts")
    texts = read_parquet(spark, f"{out}/texts")
    write_parquet(near_copy_ops.signatures(texts), f"{out}/signatures")
    return near_copy_ops.near_copies_of_train(texts, read_parquet(spark, f"{out}/signatures"))


def learn_subword_vocabulary(spark: SparkSession, root: str, merges: int = 1000, out_dir: str | None = None) -> DataFrame:
    """Subword merges learnt from all canonical train texts, saved with the first symbols."""
    from paireval.plans import vocabulary

    train, _ = pair_ops.canonical_pairs(_tables(spark, root).pairs().filter(F.col("split") == "train"))
    out = out_dir or job_dir(spark, root, "learn_subword_vocabulary")
    return vocabulary.learn_vocabulary(spark, train, merges, out)


def leaked_native_records(spark: SparkSession, root: str) -> DataFrame:
    """Native records whose premise or whole pair stands in a benchmark split, to review them one by one."""
    t = _tables(spark, root)
    return leakage_ops.leaked_native_records(t.pairs(), native_accepted(t))


def native_split_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, labels and script ratio of canonical native records per dataset."""
    t = _tables(spark, root)
    return script_ops.native_split_profile(native_accepted(t), t.datasets())


def file_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """SHA-256 manifest of every annotation file, written beside the audit report."""
    t = _tables(spark, root)
    return audit_plan.write_manifest(spark, t.annotation_files(), job_dir(spark, root, "dataset_integrity_audit"))


def dataset_integrity_audit(spark: SparkSession, root: str, enforce: bool = False, out_dir: str | None = None) -> DataFrame:
    """Writes the audit report and file manifest; with `enforce`, raises AuditFailure
    when any dataset's verdict is false. Returns the report."""
    t = _tables(spark, root)
    out = out_dir or job_dir(spark, root, "dataset_integrity_audit")
    return audit_plan.run_integrity_audit(
        spark, t.datasets(), t.expected_sizes(), t.pairs(), t.annotation_files(), out, enforce=enforce
    )


# ---- annotation files ----------------------------------------------------


def parse_delimited_files(spark: SparkSession, root: str) -> DataFrame:
    """CSV and TSV annotation files as one row per field value."""
    return long_form(parse_delimited(_tables(spark, root).annotation_files()))


def parse_jsonl_files(spark: SparkSession, root: str) -> DataFrame:
    """JSONL annotation files as one row per field value."""
    return long_form(parse_jsonl(_tables(spark, root).annotation_files()))


def parse_json_files(spark: SparkSession, root: str) -> DataFrame:
    """JSON annotation files as one row per field value."""
    return long_form(parse_json(_tables(spark, root).annotation_files()))


def resolve_column_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Canonical name of every field of every annotation file, with the file status."""
    return annotation_ops.resolve_column_aliases(parse_files(_tables(spark, root).annotation_files()))


def require_columns(spark: SparkSession, root: str) -> DataFrame:
    """Canonical columns each annotation file lacks."""
    return annotation_ops.require_columns(parse_files(_tables(spark, root).annotation_files()))


def canonicalise_labels(spark: SparkSession, root: str) -> DataFrame:
    """Class id of every raw annotation label, flagged when unmappable."""
    return annotation_ops.canonicalise_labels(parse_files(_tables(spark, root).annotation_files()))


def apply_label_map(spark: SparkSession, root: str) -> DataFrame:
    """Raw annotation labels through the exact default dictionary."""
    return annotation_ops.apply_label_map(parse_files(_tables(spark, root).annotation_files()))


def ingest_benchmark_splits(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Strict load of benchmark splits; writes canonical and quarantined rows."""
    t = _tables(spark, root)
    out = out_dir or job_dir(spark, root, "ingest_benchmark_splits")
    return ingest_plan.ingest_benchmark_splits(spark, t.pairs(), out)


def ingest_annotation_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Tolerant load of annotation files; writes native records, rejections and quarantine."""
    t = _tables(spark, root)
    out = out_dir or job_dir(spark, root, "ingest_annotation_files")
    return ingest_plan.ingest_annotation_files(spark, t.annotation_files(), out)


# ---- scoring and metrics -------------------------------------------------


def predicted_labels(spark: SparkSession, root: str) -> DataFrame:
    """Predicted class and softmax probabilities of every distinct prediction."""
    return scoring_ops.predicted_labels(_tables(spark, root).predictions())


def prediction_table(spark: SparkSession, root: str) -> DataFrame:
    """Per-example prediction rows with texts, ids, names and probabilities."""
    t = _tables(spark, root)
    return scoring_ops.prediction_table(scored(t), example_texts(t))


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy in percent per run, checkpoint and split."""
    return metric_ops.accuracy(counts(_tables(spark, root)))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Dense confusion counts per run, checkpoint and split."""
    return metric_ops.confusion_matrix(counts(_tables(spark, root)))


def per_class_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1 and support per class."""
    return metric_ops.per_class_metrics(counts(_tables(spark, root)))


def averaged_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Macro and support-weighted averages per run, checkpoint and split."""
    return metric_ops.averaged_metrics(counts(_tables(spark, root)))


def prediction_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Gold and predicted counts per class side by side."""
    return metric_ops.prediction_distribution(counts(_tables(spark, root)))


def log_loss(spark: SparkSession, root: str) -> DataFrame:
    """Mean cross-entropy of the gold class."""
    return metric_ops.log_loss(counts(_tables(spark, root)))


def accuracy_margin(spark: SparkSession, root: str) -> DataFrame:
    """Sampling margin of each accuracy."""
    return metric_ops.accuracy_margin(counts(_tables(spark, root)))


def top_confusions(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Largest off-diagonal confusion cells per group."""
    return metric_ops.top_confusions(counts(_tables(spark, root)), top=k)


def collapsed_runs(spark: SparkSession, root: str, share: float = 0.9) -> DataFrame:
    """Checkpoints whose predictions pile onto one class."""
    return metric_ops.collapsed_runs(_tables(spark, root).predictions(), share)


# ---- training logs and checkpoints -----------------------------------------


def validation_curve(spark: SparkSession, root: str) -> DataFrame:
    """Clean validation trajectory of every run."""
    return log_ops.validation_curve(_tables(spark, root).eval_log())


def best_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    """Best validation checkpoint per run, overall and among kept weights."""
    return log_ops.best_checkpoint(_tables(spark, root).eval_log())


def early_stop_point(spark: SparkSession, root: str) -> DataFrame:
    """Where early stopping halts each run."""
    t = _tables(spark, root)
    return log_ops.early_stop_point(t.eval_log(), t.runs())


def train_run_summary(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per-run summary of the validation trajectory; written with the trajectory."""
    t = _tables(spark, root)
    out = out_dir or job_dir(spark, root, "train_run_summary")
    write_parquet(log_ops.validation_curve(t.eval_log()), f"{out}/trajectory")
    write_parquet(log_ops.train_run_summary(t.eval_log()), f"{out}/summary")
    return read_parquet(spark, f"{out}/summary").select(
        "run_id", "n_evaluations", "best_step", "best_epoch", "best_accuracy", "last_step"
    )


def checkpoint_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Validation accuracy, macro F1 and loss recomputed per checkpoint."""
    return checkpoint_ops.checkpoint_metrics(scored(_tables(spark, root), with_native=False))


def select_checkpoint_from_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Checkpoint choice from recomputed validation accuracy."""
    metrics = checkpoint_ops.checkpoint_metrics(scored(_tables(spark, root), with_native=False))
    return checkpoint_ops.select_checkpoint_from_predictions(metrics)


def log_vs_recomputed_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Logged against recomputed validation accuracy per run and step."""
    t = _tables(spark, root)
    metrics = checkpoint_ops.checkpoint_metrics(scored(t, with_native=False))
    return checkpoint_ops.log_vs_recomputed_accuracy(t.eval_log(), metrics)


# ---- comparisons and reports ----------------------------------------------


def target_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Test accuracy per run and step against the dataset's target."""
    t = _tables(spark, root)
    acc = metric_ops.accuracy(metric_ops.class_counts(scored(t, with_native=False)))
    return compare_ops.target_comparison(acc, t.runs(), t.datasets())


def domain_gap(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark test accuracy minus native accuracy per run."""
    return compare_ops.domain_gap(metric_ops.accuracy(counts(_tables(spark, root))))


def run_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Runs of each dataset ranked by test accuracy."""
    t = _tables(spark, root)
    return compare_ops.run_leaderboard(compare_ops.domain_gap(metric_ops.accuracy(counts(t))), t.runs())


def predict_test_and_native(spark: SparkSession, root: str, out_dir: str | None = None, show_reports: bool = True) -> DataFrame:
    """Short-form scoring of test and native sets by one checkpoint per run, with both accuracies and the gap.

    Writes per-split prediction files (input columns plus predicted_label) and,
    with `show_reports`, prints the class report and confusion matrix per split.
    """
    t = _tables(spark, root)
    rows = scored_once(t)
    out = out_dir or job_dir(spark, root, "predict_test_and_native")
    raw_texts = example_texts(t).filter(F.col("split_kind") == "benchmark").unionByName(_native_raw_texts(t))
    evaluation_plan.short_form_predictions(rows, raw_texts, out, show_reports)
    return compare_ops.test_and_native(rows)


def final_report(spark: SparkSession, root: str, enforce: bool = False, out_dir: str | None = None) -> DataFrame:
    """Scorecard per run, written as a table; with `enforce`, raises when a run lacks test metrics."""
    t = _tables(spark, root)
    accuracies = compare_ops.test_and_native(scored_once(t))
    pairs = t.pairs("dataset_id", "split")
    card = compare_ops.scorecard(t.runs(), t.datasets(), pairs, t.expected_sizes(), accuracies, t.eval_log())
    out = out_dir or job_dir(spark, root, "final_report")
    write_parquet(card, f"{out}/scorecard")
    written = read_parquet(spark, f"{out}/scorecard").select(*card.columns)
    if enforce:
        compare_ops.enforce_benchmark_metrics(written)
    return written


def evaluate_run_on_splits(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Full prediction rows of test and native splits, with metrics files per run and split."""
    t = _tables(spark, root)
    out = out_dir or job_dir(spark, root, "evaluate_run_on_splits")
    return evaluation_plan.evaluate_run_on_splits(spark, scored(t), example_texts(t), t.runs(), t.datasets(), out)


def export_predictions_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Full prediction rows written as CSV per run and split, and read back."""
    t = _tables(spark, root)
    rows = evaluation_plan.evaluation_rows(scored(t), example_texts(t))
    out = out_dir or job_dir(spark, root, "export_predictions_csv")
    return evaluation_plan.export_predictions_csv(spark, rows, out)


def metrics_store_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Headline metrics per run and split saved as JSON and read back."""
    t = _tables(spark, root)
    out = out_dir or job_dir(spark, root, "metrics_store")
    return evaluation_plan.metrics_store_roundtrip(spark, scored(t), out)


# ---- model training --------------------------------------------------------


def train_pair_classifier(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per-dataset pair classifier fitted on train, chosen on validation, saved,
    and used to predict the canonical test rows."""
    from paireval.plans import training as training_plan

    t = _tables(spark, root)
    out = out_dir or job_dir(spark, root, "train_pair_classifier")
    return training_plan.train_pair_classifier(spark, t.pairs(), out)


def train_with_early_stopping(spark: SparkSession, root: str, out_dir: str | None = None, resume: bool = False) -> DataFrame:
    """Per-dataset classifier trained by gradient steps in rounds, which stop when validation no longer improves."""
    from paireval.plans import early_stopping

    t = _tables(spark, root)
    out = out_dir or job_dir(spark, root, "train_with_early_stopping")
    return early_stopping.train_with_early_stopping(spark, t.pairs(), out, resume=resume)


def score_saved_classifier(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Accuracy of each dataset's saved classifier on its test split and native records, and their gap."""
    from paireval.plans import training as training_plan

    t = _tables(spark, root)
    out = out_dir or job_dir(spark, root, "score_saved_classifier")
    training_plan.fit_and_save(spark, t.pairs(), out)
    return training_plan.score_saved_classifier(spark, t.pairs(), native_accepted(t), f"{out}/model", out)


def saved_classifier_logits(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Class scores of each dataset's saved classifier for validation, test and native examples."""
    from paireval.plans import training as training_plan

    t = _tables(spark, root)
    out = out_dir or job_dir(spark, root, "saved_classifier_logits")
    training_plan.fit_and_save(spark, t.pairs(), out)
    return training_plan.saved_classifier_logits(spark, t.pairs(), native_accepted(t), f"{out}/model", out)


def reproduce_benchmark(spark: SparkSession, root: str, enforce: bool = False, out_dir: str | None = None) -> DataFrame:
    """Audit, training, scoring and target comparison of every dataset; with `enforce`, a failed audit stops it before training."""
    from paireval.plans import study

    t = _tables(spark, root)
    out = out_dir or job_dir(spark, root, "reproduce_benchmark")
    write_parquet(native_accepted(t), f"{out}/native")
    native = read_parquet(spark, f"{out}/native")
    return study.reproduce_benchmark(
        spark, t.datasets(), t.expected_sizes(), t.pairs(), t.annotation_files(), native, out, enforce=enforce
    )


def per_genre_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy per run, checkpoint, benchmark split and source genre of the pair."""
    t = _tables(spark, root)
    rows = scored(t, with_native=False)
    genres = t.pairs("pair_id", "genre").withColumnRenamed("pair_id", "example_id")
    return metric_ops.accuracy_by(rows.join(genres, "example_id"), "genre")


def calibration_error(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Expected calibration error of softmax confidence per run, checkpoint and split."""
    return metric_ops.calibration_error(scored(_tables(spark, root)), bins=bins)


def tokenise_pairs(spark: SparkSession, root: str, max_length: int = 128) -> DataFrame:
    """Model inputs (ids, segment ids, mask) of every canonical pair, at most max_length long."""
    from paireval.operators import tokenise as tokenise_ops

    canonical, _ = pair_ops.canonical_pairs(_tables(spark, root).pairs())
    return tokenise_ops.tokenise_pairs(canonical, max_length)


# ---- benchmark and run reviews ---------------------------------------------


def leak_free_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Every accuracy with and without the examples already seen in training."""
    t = _tables(spark, root)
    return leakage_ops.leak_free_accuracy(scored(t), t.pairs(), native_accepted(t))


def run_to_run_variation(spark: SparkSession, root: str) -> DataFrame:
    """Spread of test accuracy among runs trained with the same settings."""
    t = _tables(spark, root)
    return compare_ops.run_to_run_variation(compare_ops.test_and_native(scored_once(t, with_native=False)), t.runs())


def never_learned_examples(spark: SparkSession, root: str) -> DataFrame:
    """Validation examples that no checkpoint of any run gets right, to review their labels."""
    t = _tables(spark, root)
    return difficulty_ops.never_learned_examples(scored(t, with_native=False), t.pairs())


def hypothesis_only_baseline(spark: SparkSession, root: str) -> DataFrame:
    """How many test and native labels can be guessed from the hypothesis alone."""
    t = _tables(spark, root)
    columns = ["dataset_id", "split", "example_id", "hypothesis", "label"]
    train, _ = pair_ops.canonical_pairs(t.pairs().filter(F.col("split") == "train"))
    test, _ = pair_ops.canonical_pairs(t.pairs().filter(F.col("split") == "test"))
    native = native_accepted(t).withColumn("split", F.lit(leakage_ops.NATIVE_SPLIT)).withColumnRenamed("record_id", "example_id")
    examples = test.withColumnRenamed("pair_id", "example_id").select(*columns).unionByName(native.select(*columns))
    return difficulty_ops.hypothesis_only_baseline(train, examples)


def score_intervals(spark: SparkSession, root: str) -> DataFrame:
    """95 % intervals of each run's macro F1 and of its gap between test and native accuracy."""
    rows = scored_once(_tables(spark, root))
    return interval_ops.score_intervals(metric_ops.class_counts(rows, ["run_id", "split"], with_loss=False))


def label_giveaway_words(spark: SparkSession, root: str) -> DataFrame:
    """Hypothesis words of the train split that give the label away without the premise."""
    train, _ = pair_ops.canonical_pairs(_tables(spark, root).pairs().filter(F.col("split") == "train"))
    return difficulty_ops.label_giveaway_words(train)


def split_difficulty_profile(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Lengths, word overlap and unseen words of benchmark splits and native records, side by side."""
    t = _tables(spark, root)
    columns = ["dataset_id", "split", "premise", "hypothesis", "label"]
    benchmark, _ = pair_ops.canonical_pairs(t.pairs())
    native = native_accepted(t).withColumn("split", F.lit(leakage_ops.NATIVE_SPLIT))
    found = difficulty_ops.example_words(benchmark.select(*columns).unionByName(native.select(*columns)))
    path = f"{out_dir or job_dir(spark, root, 'split_difficulty_profile')}/example_words"
    write_parquet(found, path)
    return difficulty_ops.split_difficulty_profile(read_parquet(spark, path))
