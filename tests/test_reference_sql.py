"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from outreach.plans import campaign_reports, campaigns, engagement, feedback, intake, portfolio, retail_auto
from outreach.plans.reference_sql import reference_queries
from outreach.plans.reference_sql_lists import list_queries
from outreach.plans.reference_sql_reports import report_queries
from tests.compare import diff, duckdb_rows, spark_rows

JOBS = {
    "telecom_sms": campaigns.telecom_sms,
    "telecom_email": campaigns.telecom_email,
    "touches_sms": feedback.touches_sms,
    "touches_email": feedback.touches_email,
    "touches_bot": feedback.touches_bot,
    "touches_ivr": feedback.touches_ivr,
    "touches_all": feedback.touches_all,
    "count_file_lines": feedback.count_file_lines,
    "call_log_dedup": feedback.call_log_dedup,
    "agent_login_spans": feedback.agent_login_spans,
    "directory_mobiles": intake.directory_mobiles,
    "directory_merge": intake.directory_merge,
    "accounts_per_debtor": campaigns.accounts_per_debtor,
    "cross_portfolio_debtors": portfolio.cross_portfolio_debtors,
    "debt_band_distribution": portfolio.debt_band_distribution,
    "portfolio_contactability": portfolio.portfolio_contactability,
    "shared_phone_debtors": portfolio.shared_phone_debtors,
    "top_debtors_by_debt": portfolio.top_debtors_by_debt,
    "call_results": feedback.call_results,
    "effective_phones": feedback.effective_phones,
    "last_call_per_account": feedback.last_call_per_account,
    "bad_phone_suppression": feedback.bad_phone_suppression,
    "late_file_report": feedback.late_file_report,
    "daily_dialer_kpis": feedback.daily_dialer_kpis,
    "hourly_contactability": feedback.hourly_contactability,
    "contact_rate_by_stage": engagement.contact_rate_by_stage,
    "rolling_touches_7d": engagement.rolling_touches_7d,
    "promise_followup_list": engagement.promise_followup_list,
    "telecom_ivr": campaigns.telecom_ivr,
    "telecom_dialer": campaigns.telecom_dialer,
    "telecom_bot_single": campaigns.telecom_bot_single,
    "telecom_bot_triples": campaigns.telecom_bot_triples,
    "phone_matrix": campaigns.phone_matrix,
    "campaign_preview": campaign_reports.campaign_preview,
    "campaign_exclusion_audit": campaign_reports.campaign_exclusion_audit,
    "portfolio_duplicates": portfolio.portfolio_duplicates,
    "debtor_master": portfolio.debtor_master,
    "retail_bot": retail_auto.retail_bot,
    "retail_ivr": retail_auto.retail_ivr,
    "auto_sms": retail_auto.auto_sms,
    "auto_ivr": retail_auto.auto_ivr,
    "auto_bot": retail_auto.auto_bot,
    "auto_offer_summary": retail_auto.auto_offer_summary,
    "repair_raw_assignment": intake.repair_raw_assignment,
    "assignment_classify": intake.assignment_classify,
    "assignment_current_accounts": intake.assignment_current_accounts,
    "assignment_load": intake.assignment_load,
    "directory_extract": intake.directory_extract,
}
QUERIES = reference_queries() | report_queries() | list_queries()


def test_every_reference_query_has_a_job():
    assert set(QUERIES) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    base = f"{data_root}/{folder}"
    got = spark_rows(JOBS[name](spark, base))
    want = duckdb_rows(base, QUERIES[name])
    assert got == want, diff(got, want)
