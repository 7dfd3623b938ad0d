-- Display table of the monthly trend; rates in percent, one decimal, ties to even.
SELECT strftime(month_start_date, '%Y-%m') AS "Month",
       active_customers AS "Active customers", new_customers AS "New customers",
       reactivated_customers AS "Reactivated customers", churned_customers AS "Churned customers",
       round_even(retention_rate * 100, 1) AS "Retention rate (%)",
       round_even(churn_rate * 100, 1) AS "Churn rate (%)",
       round_even(acquisition_rate * 100, 1) AS "Acquisition rate (%)",
       round_even(reactivation_rate * 100, 1) AS "Reactivation rate (%)"
FROM {{monthly_metrics}}
