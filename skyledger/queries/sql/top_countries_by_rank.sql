SELECT * FROM {rank_by_volume} WHERE rank_by_volume <= 5
