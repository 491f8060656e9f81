"""Each report job returns exactly the rows its result SQL states, on two table sets."""

import pytest

from ticketlens.plans import corrections as co
from ticketlens.plans import dashboard_sheets as ds
from ticketlens.plans import lifecycle_reports as lr
from ticketlens.plans import plate_reports as pr
from ticketlens.plans import table_builds as tb
from ticketlens.plans import ticket_reports as tr

from tests.conftest import assert_same_rows

CASES = [
    (tr.queue_distribution, tr.QUEUE_DISTRIBUTION_SQL),
    (tr.paid_by_notice_level, tr.PAID_BY_NOTICE_LEVEL_SQL),
    (tr.paid_share_by_notice_level, tr.PAID_SHARE_BY_NOTICE_LEVEL_SQL),
    (tr.repeat_offenders, tr.REPEAT_OFFENDERS_SQL),
    (tr.repeat_offender_outcomes, tr.REPEAT_OFFENDER_OUTCOMES_SQL),
    (tr.data_quality_audit, tr.DATA_QUALITY_AUDIT_SQL),
    (tr.bad_zip_values, tr.BAD_ZIP_VALUES_SQL),
    (tr.monthly_ticket_volume, tr.MONTHLY_TICKET_VOLUME_SQL),
    (tr.make_frequencies, tr.MAKE_FREQUENCIES_SQL),
    (tr.collapse_rare_makes, tr.COLLAPSE_RARE_MAKES_SQL),
    (tr.class_balance, tr.CLASS_BALANCE_SQL),
    (tr.hour_histogram, tr.HOUR_HISTOGRAM_SQL),
    (tr.area_class_rates, tr.AREA_CLASS_RATES_SQL),
    (tr.violation_class_rates, tr.VIOLATION_CLASS_RATES_SQL),
    (tr.notice_level_class_rates, tr.NOTICE_LEVEL_CLASS_RATES_SQL),
    (tr.year_class_rates, tr.YEAR_CLASS_RATES_SQL),
    (tr.year_class_counts, tr.YEAR_CLASS_COUNTS_SQL),
    (tr.areas_by_payment_rate, tr.AREAS_BY_PAYMENT_RATE_SQL),
    (tr.top_violations_by_payment_rate, tr.TOP_VIOLATIONS_BY_PAYMENT_RATE_SQL),
    (tr.mean_fines_by_target, tr.MEAN_FINES_BY_TARGET_SQL),
    (tr.payment_rate_by_area_year, tr.PAYMENT_RATE_BY_AREA_YEAR_SQL),
    (tr.payment_rate_by_plate_state, tr.PAYMENT_RATE_BY_PLATE_STATE_SQL),
    (tr.payment_rate_by_hour, tr.PAYMENT_RATE_BY_HOUR_SQL),
    (tr.payment_rate_by_make, tr.PAYMENT_RATE_BY_MAKE_SQL),
    (tr.payment_rate_by_zip, tr.PAYMENT_RATE_BY_ZIP_SQL),
    (tr.unpaid_revenue_by_year, tr.UNPAID_REVENUE_BY_YEAR_SQL),
    (tr.unpaid_revenue_by_area, tr.UNPAID_REVENUE_BY_AREA_SQL),
    (tr.fill_unknown_categories, tr.FILL_UNKNOWN_CATEGORIES_SQL),
    (tr.unpaid_revenue_by_violation, tr.UNPAID_REVENUE_BY_VIOLATION_SQL),
    (tr.repeat_offender_areas, tr.REPEAT_OFFENDER_AREAS_SQL),
    (tr.queue_delay_by_year, tr.QUEUE_DELAY_BY_YEAR_SQL),
    (tr.outcome_rates_by_fine, tr.OUTCOME_RATES_BY_FINE_SQL),
    (tr.payment_rate_by_notice_year, tr.PAYMENT_RATE_BY_NOTICE_YEAR_SQL),
    (tr.out_of_state_unpaid_by_year, tr.OUT_OF_STATE_UNPAID_BY_YEAR_SQL),
    (tr.unit_dismissal_rates, tr.UNIT_DISMISSAL_RATES_SQL),
    (tr.contested_violations, tr.CONTESTED_VIOLATIONS_SQL),
    (tr.late_entries_by_year, tr.LATE_ENTRIES_BY_YEAR_SQL),
    (pr.plate_history_at_issue, pr.PLATE_HISTORY_AT_ISSUE_SQL),
    (pr.repeat_offenders_cleaned, pr.REPEAT_OFFENDERS_CLEANED_SQL),
    (pr.violations_committed_together, pr.VIOLATIONS_COMMITTED_TOGETHER_SQL),
    (lr.open_tickets_by_month, lr.OPEN_TICKETS_BY_MONTH_SQL),
    (lr.time_to_payment_curve, lr.TIME_TO_PAYMENT_CURVE_SQL),
    (co.fill_missing_areas, co.FILL_MISSING_AREAS_SQL),
    (ds.load_dashboard_extract, ds.LOAD_DASHBOARD_EXTRACT_SQL),
    (ds.outcome_rates_by_area, ds.OUTCOME_RATES_BY_AREA_SQL),
    (ds.overall_payment_rate, ds.OVERALL_PAYMENT_RATE_SQL),
    (ds.avg_yearly_unpaid_revenue, ds.AVG_YEARLY_UNPAID_REVENUE_SQL),
    (ds.avg_yearly_unpaid_count, ds.AVG_YEARLY_UNPAID_COUNT_SQL),
    (ds.avg_yearly_unpaid_revenue_filter_first, ds.AVG_YEARLY_UNPAID_REVENUE_FILTER_FIRST_SQL),
    (ds.dashboard_headline_figures, ds.DASHBOARD_HEADLINE_FIGURES_SQL),
    (ds.yearly_rate_trend, ds.YEARLY_RATE_TREND_SQL),
    (ds.lowest_payment_areas, ds.LOWEST_PAYMENT_AREAS_SQL),
    (ds.lowest_payment_areas_filter_first, ds.LOWEST_PAYMENT_AREAS_FILTER_FIRST_SQL),
    (ds.notice_levels_by_payment_rate, ds.NOTICE_LEVELS_BY_PAYMENT_RATE_SQL),
    (ds.cross_filtered_rows, ds.CROSS_FILTERED_ROWS_SQL),
    (ds.filter_listed_areas, ds.FILTER_LISTED_AREAS_SQL),
    (ds.alias_notice_levels, ds.ALIAS_NOTICE_LEVELS_SQL),
    (ds.extract_filter_domains, ds.EXTRACT_FILTER_DOMAINS_SQL),
    (ds.extract_column_profile, ds.EXTRACT_COLUMN_PROFILE_SQL),
    (tb.prepare_tickets, tb.PREPARE_TICKETS_SQL),
    (tb.build_modeling_sample, tb.BUILD_MODELING_SAMPLE_SQL),
    (tb.build_year_slice, tb.BUILD_YEAR_SLICE_SQL),
    (tb.bernoulli_sample_tickets, tb.BERNOULLI_SAMPLE_TICKETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_job_matches_result_sql(spark, job, sql, tables):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    assert_same_rows(job(spark, base), base, sql)


def test_unit_dismissal_rates_keeps_units_above_minimum(spark):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    sql = f"SELECT * FROM ({tr.UNIT_DISMISSAL_RATES_SQL}) WHERE tickets >= 150"
    assert_same_rows(tr.unit_dismissal_rates(spark, base, min_tickets=150), base, sql)
