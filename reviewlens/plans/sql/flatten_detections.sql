SELECT run_id, pr_id, sha, type, description, array_to_string(r.left_files, ';') AS left_files,
       array_to_string(r.right_files, ';') AS right_files, len(r.left_files)::INT AS n_left,
       len(r.right_files)::INT AS n_right
FROM refactorings r
