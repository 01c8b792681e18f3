categories AS (
    SELECT unnest(['Changements structurels', 'Nommage / lisibilité', 'Code mort / nettoyage',
                   'Organisation du code', 'Duplication', 'Remplacement / migration', 'Autre'])
           AS category
),

-- Comments, reviews and pull requests.
comments AS (
    SELECT id AS comment_id, pull_request_review_id, in_reply_to_id, user_login, user_type, path,
           body, instant(created_at) AS written_at,
           matched_keywords, matched_keywords != '' AS flagged,
           if(flagged, string_split(matched_keywords, ';'), []) AS labels,
           if(flagged, first_category(body), NULL) AS category,
           CASE lower(strip(user_type)) WHEN 'user' THEN 'human' WHEN 'bot' THEN 'bot'
                ELSE 'other' END AS declared_type
    FROM (SELECT *, matching_labels(body) AS matched_keywords FROM pr_review_comments)
),
distinct_comments AS (SELECT DISTINCT * FROM comments),
reviews AS (
    SELECT id AS pull_request_review_id, pr_id, instant(submitted_at) AS submitted_at
    FROM pr_reviews
),
agent_prs AS (
    SELECT id AS pr_id, number, repo_id, agent, merged, html_url, created_at, closed_at
    FROM pull_request
    WHERE agent IN ('OpenAI_Codex', 'Copilot', 'Devin', 'Cursor', 'Claude_Code')
),
repositories AS (SELECT id AS repo_id, full_name, language FROM repository),
supported_prs AS (
    SELECT * FROM agent_prs JOIN repositories USING (repo_id) WHERE language IN ('Java', 'Python')
),
linked AS (
    SELECT * FROM comments JOIN reviews USING (pull_request_review_id) JOIN agent_prs USING (pr_id)
),
distinct_linked AS (SELECT DISTINCT * FROM linked),
cohort AS (SELECT * FROM supported_prs WHERE pr_id IN (SELECT pr_id FROM linked WHERE flagged)),
judged AS (
    SELECT *, consensus_final = 'OUI' AS actual
    FROM comment_annotations JOIN distinct_comments USING (comment_id)
    WHERE consensus_final IN ('OUI', 'NON')
),

-- Timelines and follow-ups.
timeline AS (
    SELECT seq, pr_id, event, commit_id, parsed_at,
           if(pr_id IS NULL, NULL, last(parsed_at IGNORE NULLS) OVER backward) AS backfilled_at,
           if(pr_id IS NULL, NULL,
              coalesce(last(parsed_at IGNORE NULLS) OVER forward,
                       last(parsed_at IGNORE NULLS) OVER backward)) AS filled_at
    FROM (SELECT *, instant(created_at) AS parsed_at FROM pr_timeline)
    WINDOW forward AS (PARTITION BY pr_id ORDER BY seq),
           backward AS (PARTITION BY pr_id ORDER BY seq DESC)
),
commit_events AS (SELECT * FROM timeline WHERE event = 'committed'),
timed_comments AS (
    SELECT linked.*, language FROM linked JOIN supported_prs USING (pr_id)
    WHERE flagged AND submitted_at IS NOT NULL
),
suggestions AS (SELECT DISTINCT * FROM timed_comments WHERE path IS NOT NULL),
followups AS (
    SELECT comment_id, pr_id, path, seq, commit_id, filled_at AS committed_at
    FROM suggestions JOIN commit_events USING (pr_id)
    WHERE filled_at > submitted_at
),

-- Detector output.
runs AS (
    SELECT run_id, pr_id, sha, timezone('UTC', finished_at) AS finished_at, content,
           coalesce(try(json_type(content)) = 'OBJECT', false) AS readable,
           if(readable, content, NULL) AS document,
           len(json_extract(document, '$.commits[*]')) AS n_commits,
           len(json_extract(document, '$.commits[*].refactorings[*]')) AS n_refactorings
    FROM detector_runs
),
latest_runs AS (
    SELECT * FROM runs WHERE readable AND sha IS NULL
    QUALIFY row_number() OVER (PARTITION BY pr_id ORDER BY finished_at DESC, run_id DESC) = 1
),
entries AS (
    SELECT checkpoint_id, timezone('UTC', saved_at) AS saved_at, e.key AS entry_key,
           if(regexp_full_match(e.key, '[0-9]{1,18}'), try_cast(e.key AS BIGINT), NULL) AS pr_id,
           e.type = 'OBJECT' AS has_result,
           if(has_result, len(json_extract(e.value, '$.commits[*]')), NULL) AS n_commits,
           if(has_result, len(json_extract(e.value, '$.commits[*].refactorings[*]')), NULL)
               AS n_refactorings
    FROM detector_checkpoints,
         json_each(if(try(json_type(content)) = 'OBJECT', content, '{}')) e
    QUALIFY row_number() OVER (PARTITION BY checkpoint_id, e.key ORDER BY e.id DESC) = 1
),
results AS (
    SELECT pr_id, 'run' AS origin, run_id AS origin_id, finished_at AS result_at, n_commits,
           n_refactorings
    FROM runs WHERE readable AND sha IS NULL
    UNION ALL
    SELECT pr_id, 'checkpoint', checkpoint_id, saved_at, n_commits, n_refactorings
    FROM entries WHERE has_result AND entry_key = pr_id::VARCHAR
),
refactorings AS (
    SELECT run_id, pr_id, coalesce(commit ->> 'sha1', '') AS sha,
           coalesce(entry ->> 'type', '') AS type,
           coalesce(entry ->> 'description', '') AS description,
           [coalesce(l ->> 'filePath', '') FOR l IN json_extract(entry, '$.leftSideLocations[*]')]
               AS left_files,
           [coalesce(l ->> 'filePath', '') FOR l IN json_extract(entry, '$.rightSideLocations[*]')]
               AS right_files
    FROM (SELECT *, unnest(json_extract(commit, '$.refactorings[*]')) AS entry
          FROM (SELECT run_id, pr_id, unnest(json_extract(document, '$.commits[*]')) AS commit
                FROM runs))
),
matches AS (
    SELECT DISTINCT comment_id, pr_id, path AS comment_path, sha, type, description
    FROM followups JOIN refactorings USING (pr_id)
    WHERE sha = commit_id AND list_contains(left_files || right_files, path)
),
outcomes AS (
    SELECT comment_id, pr_id, agent, language, path AS comment_path,
           coalesce(n, 0) AS n_followups,
           CASE WHEN n_followups = 0 THEN if(merged, 'Non appliqué', 'PR abandonnée')
                WHEN comment_id IN (SELECT comment_id FROM matches) THEN 'Appliqué (confirmé)'
                WHEN comment_id IN (SELECT comment_id
                                    FROM followups JOIN pr_commit_details USING (pr_id, path)
                                    WHERE sha = commit_id) THEN 'Appliqué (non confirmé)'
                ELSE 'Non appliqué' END AS classification
    FROM suggestions
    LEFT JOIN (SELECT comment_id, count(DISTINCT commit_id) AS n FROM followups GROUP BY ALL)
        USING (comment_id)
),

-- Tagged comments and their reports.
tagged_text AS (SELECT coalesce(COLUMNS(*), '') FROM tagged_comments),
tagged_labels AS (
    SELECT row_id, agent, matched_keywords, place, label, coalesce(category, 'Autre') AS category,
           coalesce(type, 'Autre / a verifier') AS type
    FROM (SELECT *, strip(part) AS label
          FROM (SELECT *, row_number() OVER () AS row_id FROM tagged_text),
               unnest(string_split(matched_keywords, ';')) WITH ORDINALITY parts(part, place))
    LEFT JOIN lexicon USING (label)
    WHERE label != ''
),
cell_classes AS (
    SELECT matched_keywords, arg_min(label, place) AS first_label,
           list(category ORDER BY place) AS cs, list(type ORDER BY place) AS ts
    FROM (SELECT DISTINCT * EXCLUDE (row_id, agent) FROM tagged_labels) GROUP BY matched_keywords
),
comment_report AS (
    SELECT * EXCLUDE (pieces, tail, first_label, cs, ts),
           if(len(pieces) >= 5 AND contains(pieces[3], 'forge.example'),
              pieces[4] || '/' || pieces[5], '') AS repo_full_name,
           coalesce(if(tail[-2] = 'pull', tail[-1], tail[list_position(tail, 'pull') + 1]), '')
               AS pr_number,
           lower(strip(user_type_inline)) = 'user' AS is_human_comment,
           lower(strip(user_type_inline)) = 'bot' AS is_bot_comment,
           coalesce(first_label, '') AS primary_keyword,
           coalesce(array_to_string([c FOR c, i IN cs IF list_position(cs, c) = i], ' | '),
                    'Aucune') AS refactoring_category,
           coalesce(array_to_string([t FOR t, i IN ts IF list_position(ts, t) = i], ' | '),
                    'Aucun type detecte') AS refactoring_type
    FROM (SELECT *, string_split(strip(html_url), '/') AS pieces,
                 string_split(rtrim(strip(html_url), '/'), '/') AS tail
          FROM tagged_text)
    LEFT JOIN cell_classes USING (matched_keywords)
),
pr_values AS (
    SELECT pr_id, field, strip(raw) AS value, min((agent, id_inline)) AS place
    FROM (UNPIVOT (SELECT pr_id, agent, id_inline, user_inline AS authors,
                          user_type_inline AS user_types, path AS files, matched_keywords,
                          refactoring_category AS categories, refactoring_type AS type_refactoring,
                          '[' || strip(user_inline) || '] ' || strip(path) || ': '
                              || one_line(body_inline) AS comment_previews
                   FROM comment_report)
          ON COLUMNS(* EXCLUDE (pr_id, agent, id_inline)) INTO NAME field VALUE raw)
    WHERE value != '' GROUP BY ALL
),
pr_cells AS (
    SELECT pr_id, field, count(*) AS n, string_agg(value, chr(10) ORDER BY place) AS text
    FROM pr_values GROUP BY ALL
),
pr_report AS (
    SELECT pr_id, first.agent, first.repo_full_name, first.pr_number, first.html_url,
           total_comments, human_comments, bot_comments,
           round_even(human_comments / total_comments * 100 * 10, 0) / 10 AS pct_human_comments,
           round_even(bot_comments / total_comments * 100 * 10, 0) / 10 AS pct_bot_comments,
           comments_with_keywords, comments_with_keywords > 0 AS has_keyword_match,
           coalesce(n['authors'], 0) AS unique_authors, coalesce(text['authors'], '') AS authors,
           coalesce(text['user_types'], '') AS user_types,
           coalesce(n['files'], 0) AS unique_files, coalesce(text['files'], '') AS files,
           coalesce(text['matched_keywords'], '') AS matched_keywords,
           text['categories'] AS categories,
           text['type_refactoring'] AS type_refactoring,
           text['comment_previews'] AS comment_previews
    FROM (SELECT pr_id,
                 min(struct_pack(agent, id_inline, repo_full_name, pr_number, html_url)) AS first,
                 count(*) AS total_comments, count(*) FILTER (is_human_comment) AS human_comments,
                 count(*) FILTER (is_bot_comment) AS bot_comments,
                 count(*) FILTER (strip(matched_keywords) != '') AS comments_with_keywords
          FROM comment_report GROUP BY pr_id)
    JOIN (SELECT pr_id, map_from_entries(list((field, n))) AS n,
                 map_from_entries(list((field, text))) AS text
          FROM pr_cells GROUP BY pr_id) USING (pr_id)
),
agent_report AS (
    SELECT agent, row_number() OVER (ORDER BY pr_count DESC, agent)::INT AS position,
           * EXCLUDE (agent),
           round_even(total_comments / pr_count * 100, 0) / 100 AS avg_comments_per_pr,
           round_even(human_comments / total_comments * 100 * 10, 0) / 10 AS pct_human_comments,
           round_even(bot_comments / total_comments * 100 * 10, 0) / 10 AS pct_bot_comments
    FROM (SELECT agent, count(*) AS pr_count, sum(total_comments)::BIGINT AS total_comments,
                 sum(human_comments)::BIGINT AS human_comments,
                 sum(bot_comments)::BIGINT AS bot_comments,
                 sum(comments_with_keywords)::BIGINT AS comments_with_keywords
          FROM pr_report GROUP BY agent)
)
