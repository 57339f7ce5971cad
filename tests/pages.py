"""Renders small landed pages in the shapes the sites serve (made-up content)."""

import datetime as dt
import json

from courtlake import schemas

SITE = "https://www.courtstats.example"
T0 = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def envelope(html, ok=True):
    if not ok:
        return json.dumps({"status": "error", "message": "timeout", "solution": None})
    return json.dumps({"status": "ok", "message": "", "solution": {"url": "", "status": 200, "response": html}})


def award_page(year, lines):
    cells = "".join(f"<tr><td>{a or ''}</td><td>{r}</td><td>{s}</td></tr>" for a, r, s in lines)
    return (f'<html><body><select><option value="#">Year</option><option value="//www.courtstats.example/league/0/'
            f'history/awards/_/year/{year}">{year}</option></select><table><tr><td class="title">Awards {year}</td>'
            f'</tr><tr class="colhead"><td>AWARD</td><td>WINNER</td><td>STATS</td></tr>{cells}</table></body></html>')


def salary_page(i, n, lines, ragged=False):
    rows = "".join(f"<tr><td>{rk}</td><td>{name}</td><td>{team}</td><td>{sal}</td></tr>" if name == "NAME" else
                   f"<tr><td>{rk}</td><td><a href='/p'>{name}</a>, G</td><td><a>{team}</a></td><td>{sal}</td></tr>"
                   for rk, name, team, sal in lines)
    extra = "<tr><td>99</td></tr>" if ragged else ""
    header = ('<tr class="colhead"><td width="5%">RK</td><td width="30%">NAME</td><td width="30%">TEAM</td>'
              '<td width="20%">SALARY</td></tr>')
    return (f'<html><body><div class="page-numbers">{i} of {n}</div><table>{header}{rows}{extra}</table>'
            f'</body></html>')


def stats_page(lines, extra_name_row=False):
    names = "".join(f'<tr class="Table__TR Table__TR--sm"><td>{rk}</td><td><a href="/p">{name}</a>'
                    f'<span>{team}</span></td></tr>' for rk, name, team, _ in lines)
    if extra_name_row:
        names += '<tr class="Table__TR Table__TR--sm"><td>99</td><td><a>X</a><span>Y</span></td></tr>'
    nums = "".join('<tr class="Table__TR Table__TR--sm">' + "".join(f"<td>{v}</td>" for v in vals) + "</tr>"
                   for _, _, _, vals in lines)
    return (f'<html><body><select><option data-param-value="2022|2" value="2022|2">2021-22 Regular Season</option>'
            f'</select><table><thead><tr><th>RK</th><th>Name</th></tr></thead><tbody>{names}</tbody></table>'
            f'<table><tbody>{nums}</tbody></table></body></html>')


def injury_index(types):
    links = "".join(f'<tr><td><a href="/league/0/injury/{t.lower().replace(" ", "-")}">{t}</a></td></tr>'
                    for t in types)
    return f"<html><body><table>{links}</table></body></html>"


def injury_page(lines):
    head = "<tr><th>PLAYER</th><th>TEAM</th><th>INJURED ON</th><th>RETURNED</th><th>DAYS MISSED</th></tr>"
    rows = "".join("<tr>" + "".join(f"<td><span>{v}</span></td>" if i == 0 else f"<td>{v}</td>"
                                    for i, v in enumerate(line)) + "</tr>" for line in lines)
    return f"<html><body><table>{head}{rows}</table></body></html>"


def pages_df(spark, rows):
    """rows: (page_id, url, label, minutes after T0, html or None for a failed fetch)."""
    data = [(pid, url, label, T0 + dt.timedelta(minutes=m), envelope(html, html is not None))
            for pid, url, label, m, html in rows]
    return spark.createDataFrame(data, schemas.WEB_PAGES)
