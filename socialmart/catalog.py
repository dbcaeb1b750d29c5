"""Registry of the jobs available from the command line, grouped by category."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from socialmart.models import clustering, labelling, likes
from socialmart.plans import refresh
from socialmart.plans.curated import current, engagement, loads
from socialmart.plans.ingest import (
    backfill,
    catch_up,
    flatten,
    full_refresh,
    incremental,
    inspection,
    keys,
    limits,
    progress,
    reload,
    scraper_files,
    seeding,
    selection,
    targets,
)
from socialmart.plans.insights import audience, comments, cross_posts, posts, rules
from socialmart.plans.sheets import csv_load, drift, explore, profiling, repairs, typed
from socialmart.plans.star import (
    build,
    calendar,
    dimensions,
    facts,
    integrity,
    publishing,
    reports,
)
from socialmart.streaming import comments as live_comments
from socialmart.streaming import posts as live_posts
from socialmart.streaming import reactions

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, list[Job]] = {
    "Scheduled loads": [
        refresh.end_to_end_refresh,
        incremental.incremental_ingest,
        full_refresh.full_refresh_ingest,
        backfill.resume_comment_backfill,
        catch_up.comment_catch_up,
        reload.ig_comments_reload,
        seeding.seed_progress,
    ],
    "Landed payloads": [
        flatten.ingest_fb_posts,
        flatten.ingest_fb_comments,
        flatten.ingest_ig_posts,
        flatten.ingest_ig_comments,
        inspection.payload_key_inventory,
        inspection.payload_shapes,
        inspection.ig_post_inspection,
        inspection.payload_faults,
        inspection.fetch_caps,
        limits.fetch_limit_advice,
    ],
    "Ingest state": [
        scraper_files.load_scraper_files,
        progress.progress_rows,
        progress.pending_pages,
        progress.state_reconciliation,
        keys.post_keys,
        keys.existing_keys,
        selection.incremental_posts,
        selection.incremental_comments,
        selection.boundary_check,
        incremental.run_summary,
        targets.competitor_handles,
    ],
    "Sheets": [
        csv_load.load_csv_sheets,
        csv_load.sheet_csv_load,
        drift.comments_drift_append,
        typed.typed_posts,
        typed.typed_comments,
        typed.conversion_failures,
        typed.campaign_star,
        typed.intent_star,
        profiling.sheet_profile,
        profiling.approx_sheet_profile,
        profiling.auto_type_report,
        repairs.brand_name_variants,
        repairs.recoverable_post_ids,
        repairs.shifted_comments_repaired,
        explore.explore_fb_posts,
        explore.explore_ig_posts,
        explore.explore_fb_comments,
        explore.explore_ig_comments,
    ],
    "Star schema": [
        build.star_build,
        publishing.published_star_reports,
        calendar.calendar_extension,
        dimensions.dim_brand,
        dimensions.dim_campaign,
        facts.fact_posts,
        facts.dim_comments,
        facts.preview_fact,
        facts.preview_comments,
        facts.star_dropped_rows,
        integrity.star_constraints_audit,
        integrity.audit_stored_star,
        integrity.key_violations,
        integrity.star_enforced_load,
    ],
    "Reports": [
        reports.top_brands,
        reports.campaign_sentiment,
        reports.campaign_sentiment_dedup,
        reports.monthly_trend,
        reports.calendar_engagement_cube,
        publishing.stored_star_reports,
    ],
    "Curated tables": [
        current.current_posts,
        current.current_comments,
        engagement.posts_merge_fetched,
        engagement.post_engagement_history,
        loads.dim_brand_stable_keys,
        loads.monthly_totals_refresh,
    ],
    "Competitors and audiences": [
        posts.brand_share_of_voice,
        posts.top_posts_per_brand,
        posts.post_format_performance,
        posts.hashtag_performance,
        posts.campaign_waves,
        cross_posts.cross_posted_content,
        posts.approx_likes_quantiles,
        comments.comment_coverage,
        comments.restock_demand,
        comments.brand_intent_monthly,
        comments.complaint_response_time,
        audience.audience_overlap,
        audience.commenter_retention,
        audience.approx_audience_size,
        audience.mention_rank,
        audience.spam_rings,
    ],
    "Keyword rules": [
        rules.classify_by_rules,
        rules.intent_rule_sets_compared,
        rules.keyword_hit_audit,
        rules.intent_rules_accuracy,
        rules.approx_unmatched_terms,
    ],
    "Streams": [
        live_posts.stream_incremental_ingest,
        live_posts.stream_brand_totals,
        live_comments.stream_dim_comments,
        live_comments.stream_daily_intents,
        reactions.stream_early_reactions,
        live_comments.stream_complaint_bursts,
    ],
    "Models": [
        labelling.intent_model,
        labelling.campaign_suggestions,
        likes.likes_model,
        clustering.brand_segments,
        clustering.general_comment_topics,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs
}
