WITH figures AS (
    SELECT run_id, '2026-02-28 02:00' AS date_text, count(*) AS n_total,
        count(*) FILTER (eligible_prime) AS n_prime,
        count(*) FILTER (eligible_wellness) AS n_wellness,
        format('{:,} EUR / an', round_even(coalesce(sum(prime_amount), 0), 0)::BIGINT) AS cost_text,
        count(*) FILTER (geo_alert_prime) AS n_alerts,
        coalesce(any_value(dq_score), 0) AS dq_score
    FROM rewards
    JOIN employees USING (employee_id)
    LEFT JOIN run_log USING (run_id)
    GROUP BY run_id
)
SELECT *, json_object('blocks', json_array(
    {type: 'header', text: {type: 'plain_text', text: 'MoveMerit : bilan des avantages sportifs'}},
    {type: 'section', fields: [
        {type: 'mrkdwn', text: '*Date*' || chr(10) || date_text},
        {type: 'mrkdwn', text: '*Effectif*' || chr(10) || n_total}]},
    {type: 'section', fields: [
        {type: 'mrkdwn', text: '*Primes à 5 %*' || chr(10) || n_prime},
        {type: 'mrkdwn', text: '*Bénéficiaires bien-être*' || chr(10) || n_wellness}]},
    {type: 'section', fields: [
        {type: 'mrkdwn', text: '*Coût des primes*' || chr(10) || cost_text},
        {type: 'mrkdwn', text: '*Trajets à vérifier*' || chr(10) || n_alerts}]},
    {type: 'divider'},
    {type: 'context', elements: [
        {type: 'mrkdwn', text: 'Version 3.1.0 · qualité ' || dq_score || '/100'}]}
))::VARCHAR AS payload
FROM figures
