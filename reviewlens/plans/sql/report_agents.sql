SELECT * FROM agent_report
