-- uses: readings
WITH holdings AS (
    SELECT DISTINCT agent, period, version, meter_id
    FROM readings
    WHERE regexp_full_match(period, '\d{4}-(0[1-9]|1[0-2])')
), scopes AS (
    SELECT DISTINCT agent, version, period,
           strftime(TRY_CAST(period || '-01' AS DATE) - 1, '%Y-%m') AS earlier
    FROM holdings
), compared AS (
    SELECT * FROM scopes
    SEMI JOIN (SELECT agent, version, period AS earlier FROM scopes) USING (agent, version, earlier)
), directions AS (
    SELECT agent, version, period, 'gained' AS movement, period AS held_in, earlier AS lacking_in
    FROM compared
    UNION ALL
    SELECT agent, version, period, 'lost', earlier, period FROM compared
)
SELECT move.agent, move.period, move.version, held.meter_id, movement,
       min(other.agent) AS other_agent
FROM directions move
JOIN holdings held
    ON held.agent = move.agent AND held.version = move.version AND held.period = held_in
LEFT JOIN holdings other
    ON other.meter_id = held.meter_id AND other.version = move.version AND other.period = lacking_in
GROUP BY 1, 2, 3, 4, 5
HAVING count(*) FILTER (other.agent = move.agent) = 0
