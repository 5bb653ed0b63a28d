"""Input tables allowed for each job. Tests run the job in a directory with only those tables."""

_JOBS_BY_TABLES = {
    "rating_lines": """read_lines read_ratings rejected_rating_lines replace_delimiter name_columns
        cast_columns""",
    "movie_lines": "read_movies split_fixed",
    "rating_lines movie_lines": "full_analysis_from_text ingest_snapshot stream_ingest_snapshot",
    "rating_lines holdout_index": "select_by_index",
    "lineitem": "approx_stratified_partition order_line_effects",
    "rating_feed": "stream_latest_ratings stream_movie_effects",
    "ratings": """approx_similar_users cross_validated_penalty effect_histogram epoch_to_timestamp
        factorize_keys global_mean group_mean_effect group_shrunk_effect movie_effect pull_column
        rating_strata round_to_week similar_movies stratified_partition user_effect week_effect
        yearly_backtest point_in_time_features""",
    "ratings rating_feed": "merge_new_ratings refresh_movie_effects stream_weekly_rmse",
    "ratings score_requests": "clamp is_present",
    "ratings test_ratings": "append_rows",
    "ratings validation_ratings": "rmse",
    "ratings test_ratings validation_ratings": """knn_predictions matrix_factorization
        rating_distribution_by_set""",
    "ratings movies": """approx_key_levels backfit_effects best_and_worst_movies catalogue_gaps
        column_profile covered_holdout derive_columns enrich_ratings factor_recommendations
        genre_effect joint_linear_model lambda_grid preview_rows read_snapshot report_from_snapshot
        residuals test_fraction_comparison three_way_split write_snapshot""",
    "ratings movies rating_feed": "stream_coverage_monitor",
    "ratings movies score_requests": "completeness_counts",
    "ratings movies test_ratings": """best_lambda clamped_model covered_rows effect_ablation
        effect_order_comparison genre_effect_reg joint_penalty_grid lambda_sweep
        leaderboard_predictions leaderboard_slice mean_baseline metric_row model_leaderboard
        movie_effect_reg paired_model_comparison prediction_range recommend_top_movies train_model
        uncovered_rows user_effect_reg week_effect_reg""",
    "ratings movies test_ratings score_requests": """cold_start_predictions predict_ratings
        stream_predict_ratings""",
    "ratings movies test_ratings validation_ratings": """actual_vs_predicted append_uncovered_rows
        approx_error_quantiles blended_predictions coverage_funnel error_by_genre error_by_support
        final_validation liked_classifier lookup_effects prediction_density preview_model
        random_forest_ratings recommendation_hit_rate refit_on_train_and_test retune_with_settings
        rmse_confidence_interval table_shape audit_holdout_overlap decision_versus_regression""",
    "ratings movies test_ratings validation_ratings rating_feed": "retrain_and_promote",
}

TABLES_OF = {
    job: key.split() for key, jobs in _JOBS_BY_TABLES.items() for job in jobs.split()
}
