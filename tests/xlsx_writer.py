"""A minimal .xlsx writer used to build workbooks for the reader tests."""

from __future__ import annotations

import zipfile
from xml.sax.saxutils import escape


def _col(n: int) -> str:
    s = ""
    while n:
        n, r = divmod(n - 1, 26)
        s = chr(65 + r) + s
    return s


def write_xlsx(path: str, cells: dict[tuple[int, int], object], inline_strings: bool = False) -> None:
    """Write {(row, column): value} (1-based) to the first sheet of a workbook."""
    shared: list[str] = []
    index: dict[str, int] = {}
    rows: dict[int, list[str]] = {}
    for (r, c), v in sorted(cells.items()):
        if v is None:
            continue
        ref = f"{_col(c)}{r}"
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            xml = f'<c r="{ref}"><v>{repr(float(v)) if isinstance(v, float) else v}</v></c>'
        elif inline_strings:
            xml = f'<c r="{ref}" t="inlineStr"><is><t>{escape(str(v))}</t></is></c>'
        else:
            if v not in index:
                index[v] = len(shared)
                shared.append(v)
            xml = f'<c r="{ref}" t="s"><v>{index[v]}</v></c>'
        rows.setdefault(r, []).append(xml)
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sheet = f'<?xml version="1.0"?><worksheet {ns}><sheetData>' + "".join(
        f'<row r="{r}">' + "".join(cs) + "</row>" for r, cs in sorted(rows.items())
    ) + "</sheetData></worksheet>"
    sst = f'<?xml version="1.0"?><sst {ns}>' + "".join(f"<si><t>{escape(s)}</t></si>" for s in shared) + "</sst>"
    workbook = f'<?xml version="1.0"?><workbook {ns} {rel_ns}><sheets><sheet name="Data" sheetId="1" r:id="rId1"/></sheets></workbook>'
    rels = (
        '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
        'Target="worksheets/sheet1.xml"/></Relationships>'
    )
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        if shared:
            z.writestr("xl/sharedStrings.xml", sst)
