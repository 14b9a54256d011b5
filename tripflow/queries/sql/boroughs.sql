-- The boroughs that reports can be requested for.
SELECT unnest(['Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island']) AS borough
