SELECT * FROM comment_report
