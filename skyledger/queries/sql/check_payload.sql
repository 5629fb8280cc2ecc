SELECT snapshot_id,
       CASE WHEN NOT coalesce(json_valid(payload), false) THEN 'not_json'
            WHEN state_count = 0 THEN 'no_states'
            WHEN len(widths) < state_count OR list_max(widths) <> 17 THEN 'bad_shape'
            ELSE 'accepted' END AS verdict,
       state_count,
       list_max(widths)::INT AS widest,
       coalesce(len([width FOR width IN widths IF width < 17]), 0) AS short_rows
FROM (
    SELECT *, [json_array_length(state) FOR state IN states IF json_type(state) = 'ARRAY'] AS widths
    FROM {payloads}
)
