"""DuckDB SQL fragments for joins shared by several queries."""

# Assign each article the lowest known section id among its facts.
ARTICLE_SECTIONS_CTE = """placed AS (
    SELECT article_id, section_name, news_desk FROM article_facts JOIN sections USING (section_id)
    WHERE article_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY section_id) = 1
)"""


def components(edges: str) -> str:
    """Build a ``components`` CTE that labels each ``node`` with the minimum node in its connected component.

    The ``edges`` table must contain every edge (``a``, ``b``) in both directions.
    """
    return f"""reach(node, other) USING KEY (node) AS (
    SELECT DISTINCT a, a FROM {edges}
    UNION ALL
    SELECT e.b, min(r.other)
    FROM reach r JOIN {edges} e ON e.a = r.node JOIN recurring.reach known ON known.node = e.b
    WHERE r.other < known.other
    GROUP BY e.b
), components AS (SELECT node, other AS component FROM reach)"""
