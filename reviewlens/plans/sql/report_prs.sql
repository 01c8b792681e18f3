SELECT * FROM pr_report
