"""Named jobs: each is a function of ``(spark, root)`` returning a DataFrame.

``root`` is the folder holding the service's tables as ``{name}.parquet``.
``JOBS`` lists them by name for the command line (``python -m viewpulse``).
Reference SQL for a job, where its result can be stated in SQL, lives in
``viewpulse/plans/sql/{name}.sql`` and is used by the tests as an independent
statement of what the job returns.
"""

from __future__ import annotations

from pathlib import Path

from viewpulse.plans import approx, audiences, catalog, checks, jobs, journeys, loading, metrics, models, records

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str | None:
    """The reference SQL of job ``name``, or None when it has none."""
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


JOBS = {
    # engagement and monetization metrics
    "funnel": metrics.funnel,
    "funnel_by_device": metrics.funnel_by_device,
    "completion_rate": metrics.completion_rate,
    "ad_exposure_rate": metrics.ad_exposure_rate,
    "upgrade_conversion": metrics.upgrade_conversion,
    "watchlist_intent": metrics.watchlist_intent,
    "device_engagement": metrics.device_engagement,
    "engagement_kpis": metrics.engagement_kpis,
    "subscription_growth": metrics.subscription_growth,
    "device_breakdown": metrics.device_breakdown,
    "monetization": metrics.monetization,
    "completion_by_genre": metrics.completion_by_genre,
    "watch_time_by_title": metrics.watch_time_by_title,
    "top_titles": metrics.top_titles,
    "search_terms": metrics.search_terms,
    "user_engagement_profile": metrics.user_engagement_profile,
    "retention_cohorts": metrics.retention_cohorts,
    "late_arrival_report": metrics.late_arrival_report,
    "step_latency": metrics.step_latency,
    "plan_downgrades": metrics.plan_downgrades,
    "ad_frequency": metrics.ad_frequency,
    "session_length_bands": metrics.session_length_bands,
    "search_to_play": metrics.search_to_play,
    # journeys between actions, titles and plans
    "journey_transitions": journeys.journey_transitions,
    "upgrade_attribution": journeys.upgrade_attribution,
    "title_retention": journeys.title_retention,
    "also_watched": journeys.also_watched,
    "time_to_upgrade": journeys.time_to_upgrade,
    "plan_downgrades_share": journeys.plan_downgrades_share,
    "ad_load_return": journeys.ad_load_return,
    # audiences
    "audience_cube": audiences.audience_cube,
    "shared_accounts": audiences.shared_accounts,
    "evaluate_recommendations": audiences.evaluate_recommendations,
    # quality checks and profiles
    "check_not_null": checks.check_not_null,
    "check_types": checks.check_types,
    "check_primary_key": checks.check_primary_key,
    "check_foreign_keys": checks.check_foreign_keys,
    "check_domains": checks.check_domains,
    "audit_sessions": checks.audit_sessions,
    "audit_events": checks.audit_events,
    "data_quality_audit": checks.data_quality_audit,
    "row_counts": checks.row_counts,
    "titles_profile": checks.titles_profile,
    "preview_titles": checks.preview_titles,
    "distribution_counts": checks.distribution_counts,
    "high_water_marks": checks.high_water_marks,
    # catalog and row-level derivations
    "genre_weight_totals": catalog.genre_weight_totals,
    "year_band_lookup": catalog.year_band_lookup,
    "duration_bands": catalog.duration_bands,
    "catalog_codes": catalog.catalog_codes,
    "assign_weighted_variants": catalog.assign_weighted_variants,
    "recompute_percent_watched": catalog.recompute_percent_watched,
    "recompute_watch_seconds": catalog.recompute_watch_seconds,
    "session_end_from_duration": catalog.session_end_from_duration,
    "normalize_event_times": catalog.normalize_event_times,
    "events_with_titles": catalog.events_with_titles,
    "completion_segments": catalog.completion_segments,
    # lookups, samples, numbering and lifecycle steps
    "first_action": records.first_action,
    "plays_with_context": records.plays_with_context,
    "events_for_plan": records.events_for_plan,
    "users_without_history": records.users_without_history,
    "users_with_upgrade": records.users_with_upgrade,
    "daily_sessions_gapfree": records.daily_sessions_gapfree,
    "gapfree_event_numbers": records.gapfree_event_numbers,
    "hash_buckets": records.hash_buckets,
    "sample_users_by_key": records.sample_users_by_key,
    "sample_plays_by_rule": records.sample_plays_by_rule,
    "plan_as_of": records.plan_as_of,
    "plan_intervals": records.plan_intervals,
    "upgrade_candidates": records.upgrade_candidates,
    "upgrade_events": records.upgrade_events,
    "record_plan_changes": records.record_plan_changes,
    "backfill_plan_history": jobs.backfill_plan_history,
    "apply_upgrades": jobs.apply_upgrades,
    # jobs that write tables
    "create_and_load_tables": loading.create_and_load_tables,
    "build_play_facts": loading.build_play_facts,
    "standardize_values": loading.standardize_values,
    "load_titles": jobs.load_titles,
    "load_users": jobs.load_users,
    "load_sessions": jobs.load_sessions,
    "ingest_events": jobs.ingest_events,
    "derive_missing_app_opens": jobs.derive_missing_app_opens,
    "subscription_upgrade_run": jobs.subscription_upgrade_run,
    "reconcile_subscriptions": jobs.reconcile_subscriptions,
    "compact_event_log": jobs.compact_event_log,
    "write_clustered_tables": jobs.write_clustered_tables,
    "export_dashboard_reports": jobs.export_dashboard_reports,
    # approximate reports and models
    "approx_daily_active_users": approx.approx_daily_active_users,
    "approx_watch_time_quantiles": approx.approx_watch_time_quantiles,
    "approx_top_titles": approx.approx_top_titles,
    "upgrade_propensity": models.upgrade_propensity,
    "title_recommendations": models.title_recommendations,
}
