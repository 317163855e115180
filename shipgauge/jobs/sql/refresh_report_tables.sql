-- uses: executive_summary, monthly_otd_trend, monthly_revenue_trend, worst_states
-- uses: supplier_scorecard, abc_summary, supplier_risk_matrix, critical_suppliers
-- uses: supplier_detail, supplier_monthly_trend, supplier_category_mix
-- uses: late_handover_pareto, late_order_decomposition, monthly_lead_time, complaint_lift
-- uses: dq_report, dq_by_dimension
SELECT * FROM (VALUES
    ('executive_summary', 'overview', (SELECT count(*) FROM executive_summary)),
    ('monthly_otd_trend', 'overview', (SELECT count(*) FROM monthly_otd_trend)),
    ('monthly_revenue_trend', 'overview', (SELECT count(*) FROM monthly_revenue_trend)),
    ('worst_states', 'overview', (SELECT count(*) FROM worst_states)),
    ('supplier_scorecard', 'scorecard', (SELECT count(*) FROM supplier_scorecard)),
    ('abc_summary', 'scorecard', (SELECT count(*) FROM abc_summary)),
    ('supplier_risk_matrix', 'scorecard', (SELECT count(*) FROM supplier_risk_matrix)),
    ('critical_suppliers', 'scorecard', (SELECT count(*) FROM critical_suppliers)),
    ('supplier_detail', 'detail', (SELECT count(*) FROM supplier_detail)),
    ('supplier_monthly_trend', 'detail', (SELECT count(*) FROM supplier_monthly_trend)),
    ('supplier_category_mix', 'detail', (SELECT count(*) FROM supplier_category_mix)),
    ('late_handover_pareto', 'delivery', (SELECT count(*) FROM late_handover_pareto)),
    ('late_order_decomposition', 'delivery', (SELECT count(*) FROM late_order_decomposition)),
    ('monthly_lead_time', 'delivery', (SELECT count(*) FROM monthly_lead_time)),
    ('complaint_lift', 'delivery', (SELECT count(*) FROM complaint_lift)),
    ('dq_report', 'quality', (SELECT count(*) FROM dq_report)),
    ('dq_by_dimension', 'quality', (SELECT count(*) FROM dq_by_dimension))
) AS stored(result_name, page, row_count)
