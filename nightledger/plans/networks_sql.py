"""DuckDB reference queries for the ``networks`` jobs."""

from nightledger.plans.desk_sql import CLIENT_CARDS
from nightledger.sources.parsing_sql import build_cte_query

_LINK_AND_BLACKLIST_CTES = """
links AS (
    SELECT a.client_id AS a, b.client_id AS b FROM clients_hist a JOIN clients_hist b USING (phone)
    UNION SELECT a.client_id, b.client_id
        FROM clients_hist a JOIN clients_hist b USING (passport_num)),
listed AS (
    SELECT DISTINCT client_id FROM clients_hist SEMI JOIN fact_blacklist USING (passport_num))"""

IDENTITY_RINGS = f"""
WITH RECURSIVE {_LINK_AND_BLACKLIST_CTES},
reach (a, b) AS (
    FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a)
SELECT a AS client_id, min(b) AS ring_id, count(*) AS ring_size,
    count(listed.client_id) AS listed_members
FROM reach LEFT JOIN listed ON b = listed.client_id GROUP BY a HAVING ring_size > 1
"""

LINK_DISTANCES = f"""
WITH RECURSIVE {_LINK_AND_BLACKLIST_CTES},
reached (client_id, hops, nearest_listed) USING KEY (client_id) AS (
    SELECT client_id, 0, client_id FROM listed
    UNION ALL
    SELECT b, min(hops) + 1, min(nearest_listed) FROM reached JOIN links ON client_id = a
    WHERE b NOT IN (SELECT client_id FROM recurring.reached) GROUP BY b)
SELECT * FROM reached
"""


def _build_risk_scores_query(passes: int) -> str:
    ctes = {
        "edges": """SELECT DISTINCT card_num, terminal FROM fact_transactions
            WHERE card_num IS NOT NULL AND terminal IS NOT NULL""",
        "risky": f"""SELECT card_num FROM {CLIENT_CARDS} JOIN bank_clients USING (client_id)
            SEMI JOIN fact_blacklist USING (passport_num)""",
        "cards_0": """SELECT DISTINCT card_num, (card_num IN (FROM risky))::DOUBLE AS score
            FROM edges""",
    }
    for iteration in range(1, passes + 1):
        ctes[f"terminals_{iteration}"] = f"""SELECT terminal, avg(score) AS score
            FROM edges JOIN cards_{iteration - 1} USING (card_num) GROUP BY 1"""
        ctes[f"cards_{iteration}"] = f"""
            SELECT card_num, 0.15 * any_value(cards_0.score) + 0.85 * avg(t.score) AS score
            FROM edges JOIN terminals_{iteration} t USING (terminal) JOIN cards_0 USING (card_num)
            GROUP BY 1"""
    final_select = f"""SELECT 'card' AS entity, card_num AS entity_key, score FROM cards_{passes}
    UNION ALL SELECT 'terminal', terminal, score FROM terminals_{passes}"""
    return build_cte_query(ctes, final_select)


RISK_SCORES = _build_risk_scores_query(10)
