SELECT store_id, hour, avg_turnover, share FROM profile
