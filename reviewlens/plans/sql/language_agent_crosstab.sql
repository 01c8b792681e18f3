PIVOT (SELECT 'java_python' AS cohort, language, agent FROM supported_prs
       UNION ALL SELECT 'with_suggestion', language, agent FROM cohort)
ON agent IN ('OpenAI_Codex', 'Copilot', 'Devin', 'Cursor', 'Claude_Code') USING count(*)
