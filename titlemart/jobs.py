"""Registry of all jobs and queries, used by the CLI and as an index of the library."""

from __future__ import annotations

from titlemart.plans.analytics.catalogue import (
    critic_user_gap,
    publisher_portfolio,
    release_cube,
)
from titlemart.plans.analytics.returns import (
    attention_return_index,
    game_scorecard,
    score_attention_correlation,
)
from titlemart.plans.analytics.shares import (
    attention_concentration,
    genre_monthly_hours,
    genre_yearly_top_games,
    share_of_total,
)
from titlemart.plans.analytics.timelines import (
    chart_rank_moves,
    chart_streaks,
    launch_decay_curve,
    timeline_gap_fill,
    viewing_spikes,
)
from titlemart.plans.documents.crawl_history import (
    json_field_profile,
    price_history,
    tag_vote_shares,
)
from titlemart.plans.documents.reads import (
    document_coverage,
    language_support_search,
    timeline_share,
)
from titlemart.plans.documents.rebuild import document_elt, game_documents_load
from titlemart.plans.documents.rules import document_rule_violations
from titlemart.plans.documents.showcase import showcase_document
from titlemart.plans.documents.totals import totals_documents_merge
from titlemart.plans.documents.updates import game_documents_upsert, timeline_refresh
from titlemart.plans.learning.forecast import next_month_hours_forecast
from titlemart.plans.learning.games import (
    chart_entry_model,
    critic_score_model,
    game_segments,
)
from titlemart.plans.learning.title_pairs import title_match_model
from titlemart.plans.linking.reviews import (
    best_review_per_title,
    review_platform_mapping,
)
from titlemart.plans.linking.titles import (
    ambiguous_titles,
    misspelt_title_matches,
    subtitle_title_matches,
    unmatched_titles,
)
from titlemart.plans.mart.increments import (
    mart_delivery_append,
    monthly_facts_append,
    name_dimensions_extend,
)
from titlemart.plans.mart.loads import (
    game_languages_load,
    game_links_load,
    game_platforms_load,
    game_table_load,
    monthly_facts_load,
    monthly_totals_load,
    name_dimensions_load,
    review_entries_load,
)
from titlemart.plans.mart.rebuild import (
    mart_integrity,
    mart_rebuild,
    mart_table_listing,
    relational_elt,
)
from titlemart.plans.networks.series import game_series
from titlemart.plans.networks.studios import studio_influence, studio_networks
from titlemart.plans.networks.tags import similar_games_by_tags, tag_cooccurrence
from titlemart.plans.profiling.columns import period_span, top_review_platforms
from titlemart.plans.profiling.estimates import (
    approx_column_cardinality,
    approx_frequent_names,
    approx_hours_quantiles,
    approx_title_overlap,
)
from titlemart.plans.profiling.overlap import core_titles, title_overlap
from titlemart.plans.profiling.report import source_profile_report
from titlemart.plans.quality.accounting import monthly_row_accounting
from titlemart.plans.quality.delivery import (
    load_reconciliation,
    misencoded_lines,
    source_file_overview,
)
from titlemart.plans.quality.parity import mart_document_parity
from titlemart.plans.quality.staged_rows import (
    bad_number_report,
    constraint_violations,
    date_parse_failures,
    duplicate_keys_report,
)
from titlemart.plans.staging.csv_loads import (
    catalogue_csv_load,
    critic_reviews_csv_load,
    monthly_stats_csv_load,
    monthly_totals_csv_load,
)
from titlemart.plans.staging.encodings import detected_encoding_load
from titlemart.plans.staging.json_loads import (
    catalogue_json_unnest,
    jsonl_staging_export,
)
from titlemart.streaming.chart_feed import (
    stream_arrival_monitor,
    stream_monthly_facts,
    stream_monthly_leaders,
)
from titlemart.streaming.crawl_feed import stream_document_upsert, stream_title_matches

JOBS_BY_SUBJECT = {
    "staging": (
        catalogue_csv_load,
        monthly_stats_csv_load,
        monthly_totals_csv_load,
        critic_reviews_csv_load,
        detected_encoding_load,
        catalogue_json_unnest,
        jsonl_staging_export,
    ),
    "mart": (
        monthly_facts_append,
        name_dimensions_extend,
        game_table_load,
        name_dimensions_load,
        game_links_load,
        game_languages_load,
        game_platforms_load,
        monthly_totals_load,
        monthly_facts_load,
        review_entries_load,
        relational_elt,
        mart_rebuild,
        mart_integrity,
        mart_table_listing,
        mart_delivery_append,
    ),
    "documents": (
        json_field_profile,
        tag_vote_shares,
        price_history,
        timeline_share,
        document_coverage,
        language_support_search,
        document_elt,
        game_documents_load,
        document_rule_violations,
        showcase_document,
        totals_documents_merge,
        game_documents_upsert,
        timeline_refresh,
    ),
    "quality": (
        monthly_row_accounting,
        source_file_overview,
        misencoded_lines,
        load_reconciliation,
        mart_document_parity,
        constraint_violations,
        duplicate_keys_report,
        date_parse_failures,
        bad_number_report,
    ),
    "profiling": (
        top_review_platforms,
        period_span,
        approx_title_overlap,
        approx_column_cardinality,
        approx_hours_quantiles,
        approx_frequent_names,
        title_overlap,
        core_titles,
        source_profile_report,
    ),
    "linking": (
        review_platform_mapping,
        best_review_per_title,
        unmatched_titles,
        ambiguous_titles,
        misspelt_title_matches,
        subtitle_title_matches,
    ),
    "analytics": (
        publisher_portfolio,
        critic_user_gap,
        release_cube,
        game_scorecard,
        attention_return_index,
        score_attention_correlation,
        share_of_total,
        genre_monthly_hours,
        genre_yearly_top_games,
        attention_concentration,
        chart_rank_moves,
        timeline_gap_fill,
        chart_streaks,
        viewing_spikes,
        launch_decay_curve,
    ),
    "networks": (
        game_series,
        studio_networks,
        studio_influence,
        tag_cooccurrence,
        similar_games_by_tags,
    ),
    "learning": (
        next_month_hours_forecast,
        critic_score_model,
        chart_entry_model,
        game_segments,
        title_match_model,
    ),
    "streaming": (
        stream_monthly_facts,
        stream_arrival_monitor,
        stream_monthly_leaders,
        stream_document_upsert,
        stream_title_matches,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs}
