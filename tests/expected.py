"""Map each job with an exact result to its SQL or pure-Python reference implementation."""

from lotledger.plans import (
    arrears,
    arrears_sql,
    certificates,
    certificates_sql,
    comparables,
    comparables_sql,
    estimates,
    matching,
    matching_sql,
    pages,
    prepared,
    record_store,
    reports,
    reports_sql,
    roll,
    roll_sql,
    tax_base,
    tax_base_sql,
)
from lotledger.plans.steps import amounts as amount_steps
from lotledger.plans.steps import amounts_sql as amount_steps_sql
from lotledger.plans.steps import history as history_steps
from lotledger.plans.steps import history_sql as history_steps_sql
from lotledger.plans.steps import pages as page_steps
from lotledger.plans.steps import requests as request_steps
from lotledger.plans.steps import requests_sql as request_steps_sql
from lotledger.plans.steps import roll as roll_steps
from lotledger.plans.steps import roll_sql as roll_steps_sql
from lotledger.streaming import records, records_sql, requests, requests_sql
from tests.brute_force import documents as by_documents
from tests.brute_force import pages as by_pages
from tests.brute_force import reports as by_reports
from tests.brute_force import roll as by_roll

SQL_REFERENCES = {
    roll.roll_etl: roll_sql.ROLL_ETL,
    roll.national_roll_load: roll_sql.NATIONAL_ROLL_LOAD,
    roll.roll_line_rejects: roll_sql.ROLL_LINE_REJECTS,
    roll.roll_period_reload: roll_sql.ROLL_PERIOD_RELOAD,
    roll.roll_key_audit: roll_sql.ROLL_KEY_AUDIT,
    roll.roll_duplicate_rows: roll_sql.ROLL_DUPLICATE_ROWS,
    roll.roll_index_export: roll_sql.ROLL_INDEX_EXPORT,
    roll.roll_changes: roll_sql.ROLL_CHANGES,
    roll.roll_versions: roll_sql.ROLL_VERSIONS,
    matching.place_selection: matching_sql.PLACE_SELECTION,
    matching.commune_dictionary_lookup: matching_sql.COMMUNE_DICTIONARY_LOOKUP,
    matching.address_resolution: matching_sql.ADDRESS_RESOLUTION,
    matching.address_index: matching_sql.ADDRESS_INDEX,
    matching.fuzzy_address_match: matching_sql.FUZZY_ADDRESS_MATCH,
    matching.frequent_streets: matching_sql.FREQUENT_STREETS,
    arrears.instalment_status: arrears_sql.INSTALMENT_STATUS,
    arrears.first_instalments: arrears_sql.FIRST_INSTALMENTS,
    arrears.property_arrears: arrears_sql.PROPERTY_ARREARS,
    arrears.arrears_ageing: arrears_sql.ARREARS_AGEING,
    arrears.top_debtors: arrears_sql.TOP_DEBTORS,
    arrears.delinquency_streaks: arrears_sql.DELINQUENCY_STREAKS,
    arrears.balance_changes: arrears_sql.BALANCE_CHANGES,
    arrears.arrears_to_assessment: arrears_sql.ARREARS_TO_ASSESSMENT,
    certificates.certificate_inventory: certificates_sql.CERTIFICATE_INVENTORY,
    certificates.certificate_assessments: certificates_sql.CERTIFICATE_ASSESSMENTS,
    certificates.history_series_export: certificates_sql.HISTORY_SERIES_EXPORT,
    certificates.assessment_growth: certificates_sql.ASSESSMENT_GROWTH,
    certificates.assessment_panel: certificates_sql.ASSESSMENT_PANEL,
    certificates.certificate_roll_reconciliation: certificates_sql.CERTIFICATE_ROLL_RECONCILIATION,
    comparables.block_roster: comparables_sql.BLOCK_ROSTER,
    comparables.block_comparables: comparables_sql.BLOCK_COMPARABLES,
    comparables.nearest_value_comparables: comparables_sql.NEAREST_VALUE_COMPARABLES,
    comparables.block_value_position: comparables_sql.BLOCK_VALUE_POSITION,
    comparables.street_comparables: comparables_sql.STREET_COMPARABLES,
    comparables.assessment_outliers: comparables_sql.ASSESSMENT_OUTLIERS,
    comparables.address_linked_sites: comparables_sql.ADDRESS_LINKED_SITES,
    comparables.market_value_spread: comparables_sql.MARKET_VALUE_SPREAD,
    comparables.lot_lineage: comparables_sql.LOT_LINEAGE,
    reports.property_dossier: reports_sql.PROPERTY_DOSSIER,
    tax_base.tax_base_rollup: tax_base_sql.TAX_BASE_ROLLUP,
    tax_base.tax_base_bridge: tax_base_sql.TAX_BASE_BRIDGE,
    tax_base.exemption_expiry: tax_base_sql.EXEMPTION_EXPIRY,
    records.roll_ingest_stream: records_sql.ROLL_INGEST_STREAM,
    records.arrears_state_stream: records_sql.ARREARS_STATE_STREAM,
    records.valuation_change_stream: records_sql.VALUATION_CHANGE_STREAM,
    requests.request_demand_stream: requests_sql.REQUEST_DEMAND_STREAM,
    requests.request_bursts_stream: requests_sql.REQUEST_BURSTS_STREAM,
    roll_steps.read_fixed_width: roll_steps_sql.SLICED_FIELDS,
    roll_steps.coerce_integers: roll_steps_sql.INTEGER_FIELDS,
    roll_steps.with_property_key: roll_steps_sql.KEYED_LINES,
    roll_steps.filter_communes: roll_steps_sql.SERVED_ROWS,
    roll_steps.split_rejects: roll_steps_sql.INVALID_ROWS,
    roll_steps.key_audit: roll_steps_sql.KEY_COUNTS,
    roll_steps.duplicate_rows: roll_steps_sql.DUPLICATE_ROWS,
    roll_steps.first_rows: roll_steps_sql.PREVIEW,
    roll_steps.write_snapshot: roll_steps_sql.SAVED_DEDUPLICATED_ROLL,
    roll_steps.load_or_build: roll_steps_sql.SAVED_CURRENT_ROLL,
    request_steps.require_fields: request_steps_sql.COMPLETE_REQUESTS,
    request_steps.fold_names: request_steps_sql.MATCH_KEYS,
    request_steps.lookup_commune_code: request_steps_sql.ROLL_CODES,
    request_steps.lookup_treasury_label: request_steps_sql.TREASURY_LABELS,
    request_steps.match_first_containing: request_steps_sql.SUGGESTED_COMMUNES,
    request_steps.resolve_address: request_steps_sql.MATCHED_ADDRESSES,
    request_steps.nest_rows: request_steps_sql.BLOCK_LISTS,
    request_steps.flag_subject: request_steps_sql.FLAGGED_LISTS,
    amount_steps.fill_defaults: amount_steps_sql.FILLED_DETAILS,
    amount_steps.split_roll_id: amount_steps_sql.ROLL_ID_PARTS,
    amount_steps.clean_amounts: amount_steps_sql.CLEAN_AMOUNTS,
    amount_steps.convert_market_value: amount_steps_sql.CONVERTED_VALUES,
    amount_steps.fiscal_to_market_pct: amount_steps_sql.PERCENTAGES,
    amount_steps.format_amounts: amount_steps_sql.DISPLAYED_VALUES,
    amount_steps.lookup_by_key: amount_steps_sql.LATEST_TOTALS,
    amount_steps.clean_due_dates: amount_steps_sql.DUE_DATES,
    amount_steps.classify_instalments: amount_steps_sql.OWED_INSTALMENTS,
    amount_steps.next_instalment: arrears_sql.NEXT_INSTALMENTS,
    history_steps.period_grid: history_steps_sql.PERIOD_GRID,
    history_steps.assemble_text: history_steps_sql.ASSEMBLED_TEXTS,
    history_steps.with_period_label: history_steps_sql.LABELLED_TOTALS,
    history_steps.history_series: history_steps_sql.SERIES,
    history_steps.series_json: history_steps_sql.SERIES_JSON,
}

BRUTE_FORCE_REFERENCES = {
    roll.roll_index_import: by_roll.index_entries,
    roll.roll_index_restore: by_roll.restored,
    roll.roll_upsert: by_roll.master,
    roll_steps.split_property_key: by_roll.index_keys,
    roll_steps.write_keyed_json: by_roll.index_lines,
    matching.commune_crosswalk: by_pages.crosswalk,
    pages.detail_page_fields: by_pages.detail_fields,
    pages.treasury_table_rows: by_pages.treasury_rows,
    pages.option_catalogue: by_pages.catalogue,
    pages.page_layout_health: by_pages.health,
    page_steps.extract_fields: by_pages.positional_fields,
    page_steps.extract_labelled: by_pages.labelled_fields,
    page_steps.extract_table: by_pages.nested_tables,
    page_steps.extract_options: by_pages.options,
    requests.request_page_latency_stream: by_pages.service_times,
    certificates.certificate_page_texts: by_documents.page_texts,
    certificates.certificate_refiling: by_documents.placements,
    certificates.certificate_fetch_plan: by_documents.fetch_plan,
    certificates.assessment_history: by_documents.histories,
    history_steps.available_periods: by_documents.offered_grid,
    history_steps.document_pages: by_documents.pages_of_all_files,
    history_steps.extract_assessments: by_documents.mined_files,
    records.certificate_history_stream: by_documents.newest_certificates,
    estimates.repeat_assessment_index: by_documents.repeat_index,
    arrears.arrears_statement: by_reports.statements,
    arrears.ledger_refresh: by_reports.refreshed_ledger,
    comparables.neighbour_assessments: by_reports.neighbours,
    reports.property_report: by_reports.reports,
    prepared.prepared_roll_report: by_reports.answers,
    record_store.property_record_store: by_reports.records,
    pages.page_fetch_plan: by_reports.page_plan,
    reports.report_refresh: by_reports.stale_reports,
    requests.property_report_stream: by_reports.reports,
}

EXACT_JOBS = [*SQL_REFERENCES, *BRUTE_FORCE_REFERENCES]


def compute_expected_rows(job, tables) -> list[dict]:
    """Return the job's expected rows by running its reference implementation on the tables."""
    return (
        tables.query(SQL_REFERENCES[job])
        if job in SQL_REFERENCES
        else list(BRUTE_FORCE_REFERENCES[job](tables))
    )
