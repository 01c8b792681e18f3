SELECT * FROM results
QUALIFY row_number() OVER (PARTITION BY pr_id
                           ORDER BY result_at DESC, origin = 'run' DESC, origin_id DESC) = 1
