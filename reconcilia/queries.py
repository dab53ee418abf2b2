"""Catalog of the library's queries, each a function ``(spark, tables_dir)``."""

from __future__ import annotations

from reconcilia.plans import (census, cleansing, coverage, deduction, identity, jobs,
                              payment, profiles, reports, withholding)

QUERIES = {
    "deduction_audit": deduction.deduction_audit,
    "deduction_audit_rollup": deduction.deduction_audit_rollup,
    "crosswalk_deduction_codes": deduction.crosswalk_deduction_codes,
    "deduction_amount_or_percent": deduction.deduction_amount_or_percent,
    "sum_deduction_lines": deduction.sum_deduction_lines,
    "mark_deduction_entity_presence": deduction.mark_deduction_entity_presence,
    "align_deduction_ledgers": deduction.align_deduction_ledgers,
    "deduction_status_matrix": deduction.deduction_status_matrix,
    "deduction_status_totals": deduction.deduction_status_totals,
    "deduction_exceptions": deduction.deduction_exceptions,
    "preview_deduction_report": deduction.preview_deduction_report,
    "deduction_variance_by_item": deduction.deduction_variance_by_item,
    "approx_deduction_difference_quantiles": deduction.approx_deduction_difference_quantiles,
    "clean_entity_keys": cleansing.clean_entity_keys,
    "clean_ssn": cleansing.clean_ssn,
    "clean_zip": cleansing.clean_zip,
    "clean_phone": cleansing.clean_phone,
    "clean_dates": cleansing.clean_dates,
    "clean_numbers": cleansing.clean_numbers,
    "clean_initials": cleansing.clean_initials,
    "clean_suffixes": cleansing.clean_suffixes,
    "clean_gender": cleansing.clean_gender,
    "clean_veteran_status": cleansing.clean_veteran_status,
    "normalize_job_titles": cleansing.normalize_job_titles,
    "clean_pay_type": cleansing.clean_pay_type,
    "clean_employment_type": cleansing.clean_employment_type,
    "clean_employment_status": cleansing.clean_employment_status,
    "fold_text_fields": cleansing.fold_text_fields,
    "scrub_leaked_status": cleansing.scrub_leaked_status,
    "clean_bank_digits": cleansing.clean_bank_digits,
    "clean_percent": cleansing.clean_percent,
    "clean_distribution": cleansing.clean_distribution,
    "clean_account_type": cleansing.clean_account_type,
    "clean_person_names": cleansing.clean_person_names,
    "clean_money": cleansing.clean_money,
    "clean_booleans": cleansing.clean_booleans,
    "strip_punctuation_values": cleansing.strip_punctuation_values,
    "cents_to_dollars": cleansing.cents_to_dollars,
    "canonicalize_withholding_values": cleansing.canonicalize_withholding_values,
    "flag_active_employees": cleansing.flag_active_employees,
    "best_position_record": census.best_position_record,
    "dedupe_target_census": census.dedupe_target_census,
    "align_census_entities": census.align_census_entities,
    "attach_census_context": census.attach_census_context,
    "census_audit_ranked": census.census_audit_ranked,
    "census_audit_first": census.census_audit_first,
    "expand_census_fields": census.expand_census_fields,
    "classify_census_cells": census.classify_census_cells,
    "compare_employment_status": census.compare_employment_status,
    "compare_termination_reason": census.compare_termination_reason,
    "compare_numeric_fuzzy": census.compare_numeric_fuzzy,
    "waive_by_pay_type": census.waive_by_pay_type,
    "census_coverage_summary": census.census_coverage_summary,
    "split_target_sections": payment.split_target_sections,
    "derive_deposit_split": payment.derive_deposit_split,
    "rank_deposit_priority": payment.rank_deposit_priority,
    "infer_target_remainder": payment.infer_target_remainder,
    "default_single_priority": payment.default_single_priority,
    "payment_record_keys": payment.payment_record_keys,
    "contact_record_keys": payment.contact_record_keys,
    "align_contact_occurrences": payment.align_contact_occurrences,
    "contact_audit": payment.contact_audit,
    "payment_audit": payment.payment_audit,
    "pivot_withholding_last_nonblank": withholding.pivot_withholding_last_nonblank,
    "pivot_withholding_first": withholding.pivot_withholding_first,
    "withholding_left_alignment": withholding.withholding_left_alignment,
    "withholding_missing_entities": withholding.withholding_missing_entities,
    "extract_filing_codes": withholding.extract_filing_codes,
    "decode_filing_codes": withholding.decode_filing_codes,
    "label_withholding_fields": withholding.label_withholding_fields,
    "compare_blank_as_default": withholding.compare_blank_as_default,
    "compare_filing_status": withholding.compare_filing_status,
    "withholding_typed_audit": withholding.withholding_typed_audit,
    "compare_typed_withholding": withholding.compare_typed_withholding,
    "withholding_exceptions_audit": withholding.withholding_exceptions_audit,
    "withholding_mismatch_metrics": withholding.withholding_mismatch_metrics,
    "employee_discrepancy_scorecard": reports.employee_discrepancy_scorecard,
    "full_migration_audit": reports.full_migration_audit,
    "write_audit_report": jobs.write_audit_report,
    "census_ranked_status_matrix": reports.census_ranked_status_matrix,
    "census_first_status_matrix": reports.census_first_status_matrix,
    "prior_payroll_status_matrix": reports.prior_payroll_status_matrix,
    "prior_payroll_status_totals": reports.prior_payroll_status_totals,
    "contact_status_matrix": reports.contact_status_matrix,
    "payment_status_matrix": reports.payment_status_matrix,
    "withholding_status_matrix": reports.withholding_status_matrix,
    "unmapped_deduction_codes": deduction.unmapped_deduction_codes,
    "match_missing_employees": identity.match_missing_employees,
    "payment_audit_fixed": payment.payment_audit_fixed,
    "audit_coverage_summary": coverage.audit_coverage_summary,
    "order_report": reports.order_report,
    "compare_by_profile": profiles.compare_by_profile,
}
