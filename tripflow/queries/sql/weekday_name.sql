SELECT day_of_week_num, count(*) AS num_trips, day_of_week FROM ${described_trips} GROUP BY ALL
