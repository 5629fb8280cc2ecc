SELECT * FROM {conform_gold}
WHERE loadable
QUALIFY row_number() OVER (PARTITION BY window_start, origin_country ORDER BY batch_id DESC, line_no DESC) = 1
