"""Command line for the jobs: ``python -m playlens.plans.cli JOB DATA_DIR [--set name=value ...]``.

The job runs in a SparkSession built from the submit-time configuration (spark-submit or
``spark-defaults.conf``); its result table is shown, or written with ``--write PATH``.
"""

from __future__ import annotations

import argparse
import ast

from pyspark.sql import SparkSession

from playlens.plans import evaluation, exploration, labeling, modeling, profiling, stored_run, tuning

JOBS = {
    "load_plays": profiling.load_plays,
    "quarantine_bad_plays": profiling.quarantine_bad_plays,
    "split_profile": profiling.split_profile,
    "profile_splits": profiling.profile_splits,
    "count_threshold_profile": profiling.count_threshold_profile,
    "tail_coverage": profiling.tail_coverage,
    "user_labels": labeling.user_labels,
    "track_labels": labeling.track_labels,
    "prepare_indexed_splits": labeling.prepare_indexed_splits,
    "preprocess_full_job": labeling.preprocess_full_job,
    "random_subset_job": labeling.random_subset_job,
    "drop_low_counts_job": labeling.drop_low_counts_job,
    "log_count_job": labeling.log_count_job,
    "label_arriving_plays": labeling.label_arriving_plays,
    "sample_hash": labeling.sample_hash,
    "subset_keep_eval_users": labeling.subset_keep_eval_users,
    "popularity_top_k": evaluation.popularity_top_k,
    "map_full": evaluation.map_full,
    "ranking_metrics_at_k": evaluation.ranking_metrics_at_k,
    "item_mean_rmse": evaluation.item_mean_rmse,
    "grid_best": evaluation.grid_best,
    "recommendations_with_metadata": evaluation.recommendations_with_metadata,
    "tag_bias": evaluation.tag_bias,
    "year_bias": evaluation.year_bias,
    "artist_bias": evaluation.artist_bias,
    "train_als_single": tuning.train_als_single,
    "als_baseline_map": tuning.als_baseline_map,
    "tune_als_map_grid": tuning.tune_als_map_grid,
    "tune_als_grid_shard": tuning.tune_als_grid_shard,
    "merge_grid_shards": tuning.merge_grid_shards,
    "tune_als_rmse_grid": tuning.tune_als_rmse_grid,
    "tune_als_log_counts": tuning.tune_als_log_counts,
    "compare_count_transforms": tuning.compare_count_transforms,
    "train_and_test_run": stored_run.train_and_test_run,
    "evaluate_saved_model": tuning.evaluate_saved_model,
    "evaluate_test_top500": tuning.evaluate_test_top500,
    "deliver_recommendations": modeling.deliver_recommendations,
    "recommend_new_listeners": modeling.recommend_new_listeners,
    "recommend_all_users": modeling.recommend_all_users,
    "missed_plays_analysis": modeling.missed_plays_analysis,
    "fast_search_evaluation": modeling.fast_search_evaluation,
    "similar_tracks": modeling.similar_tracks,
    "similar_tracks_by_tag": modeling.similar_tracks_by_tag,
    "export_item_factors": modeling.export_item_factors,
    "items_pca_map": exploration.items_pca_map,
    "items_tsne_map": exploration.items_tsne_map,
    "items_pca_map_all": exploration.items_pca_map_all,
    "users_pca_map": exploration.users_pca_map,
}


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding the Parquet tables")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="job parameter, e.g. --set k=500 or --set output=hdfs:///runs/x")
    parser.add_argument("--write", help="write the result table to this path instead of showing it")
    args = parser.parse_args(argv)
    params = {}
    for item in args.set:
        name, _, raw = item.partition("=")
        params[name] = _value(raw)
    spark = SparkSession.builder.appName(f"playlens-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir, **params)
    if args.write:
        result.write.parquet(args.write)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
