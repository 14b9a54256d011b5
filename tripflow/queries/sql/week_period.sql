SELECT period, count(*) AS num_trips FROM ${described_trips} GROUP BY ALL
