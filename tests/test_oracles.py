"""Every job that SQL can state is compared with its DuckDB statement."""

from __future__ import annotations

import pytest

from oracle import compare, duck
from textloom.plans import corpus, corpus_sql, ingest, ingest_sql, models, models_sql, prep, prep_sql, runs, runs_sql, serving, serving_sql

CASES = {
    "minimum_slice_chunk_counts": (prep, prep_sql),
    "split_documents": (prep, prep_sql),
    "split_tweets": (prep, prep_sql),
    "split_overlap_audit": (prep, prep_sql),
    "shuffle_batches": (prep, prep_sql),
    "batch_plan": (prep, prep_sql),
    "classifier_examples": (prep, prep_sql),
    "label_balance_by_split": (prep, prep_sql),
    "duplicate_text_leakage": (prep, prep_sql),
    "vocabulary_build": (prep, prep_sql),
    "tokenize_words": (prep, prep_sql),
    "encode_fixed_length": (prep, prep_sql),
    "fixed_length_waste": (prep, prep_sql),
    "pack_chunks": (prep, prep_sql),
    "pack_summary": (prep, prep_sql),
    "mask_chunks": (prep, prep_sql),
    "mask_summary": (prep, prep_sql),
    "mlm_eval_feed": (prep, prep_sql),
    "mlm_training_feed": (prep, prep_sql),
    "encode_tweets_words": (prep, prep_sql),
    "classifier_training_feed": (prep, prep_sql),
    "corpus_stats": (corpus, corpus_sql),
    "label_conflicts": (corpus, corpus_sql),
    "index_feed_load": (corpus, corpus_sql),
    "daily_sentiment_vs_index": (corpus, corpus_sql),
    "epoch_metrics": (runs, runs_sql),
    "best_epoch": (runs, runs_sql),
    "checkpoint_epochs": (runs, runs_sql),
    "running_metrics": (runs, runs_sql),
    "step_timing": (runs, runs_sql),
    "training_time": (runs, runs_sql),
    "training_resume_point": (runs, runs_sql),
    "metric_nan_audit": (runs, runs_sql),
    "partial_pass_audit": (runs, runs_sql),
    "run_params_validate": (runs, runs_sql),
    "classifier_report": (runs, runs_sql),
    "mlm_report": (runs, runs_sql),
    "run_leaderboard": (runs, runs_sql),
    "hparam_comparison": (runs, runs_sql),
    "stage_lineage": (runs, runs_sql),
    "run_metrics_log": (runs, runs_sql),
    "hashed_features": (models, models_sql),
    "score_head": (models, models_sql),
    "evaluate_head": (models, models_sql),
    "checkpoint_validate": (models, models_sql),
    "count_model_fit": (models, models_sql),
    "masked_lm_loss": (models, models_sql),
    "mlm_count_model_selection": (models, models_sql),
    "chunk_provenance": (prep, prep_sql),
    "publish_best_models": (serving, serving_sql),
    "smoke_csv_export": (ingest, ingest_sql),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    from paths import data_root

    data_dir = f"{data_root()}/{scale}" if scale != "odd" else f"{data_root().rstrip('/')}/odd"
    job_module, sql_module = CASES[name]
    df = getattr(job_module, name)(spark, data_dir)
    diff = compare(df, duck(data_dir), getattr(sql_module, name.upper()))
    assert not diff, "\n".join(diff)
