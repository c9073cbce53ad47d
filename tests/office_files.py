"""Build minimal valid XLSX and PDF files for decoder tests."""

from __future__ import annotations

import io
import zipfile
import zlib
from itertools import batched
from xml.sax.saxutils import escape, quoteattr

OOXML_BASE_URI = "http://schemas.openxmlformats.org"
SPREADSHEET_XMLNS = f'xmlns="{OOXML_BASE_URI}/spreadsheetml/2006/main"'
RELATIONSHIPS_NAMESPACE = f"{OOXML_BASE_URI}/officeDocument/2006/relationships"
SHEET_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"

CELL_WIDTH, LINE_HEIGHT, MARGIN = 200, 10, 40
ROWS_PER_PAGE = 40

Sheets = list[tuple[str, list[list[str | None]]]]


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        65 + index % 26
    )


def _relationships(targets: list[tuple[str, str]]) -> str:
    entries = "".join(
        f'<Relationship Id="rId{n}" Type="{RELATIONSHIPS_NAMESPACE}/{kind}" Target="{target}"/>'
        for n, (kind, target) in enumerate(targets, 1)
    )
    return f'<Relationships xmlns="{OOXML_BASE_URI}/package/2006/relationships">{entries}</Relationships>'


def build_workbook(sheets: Sheets) -> bytes:
    shared_strings, parts, sheets_xml = {}, {}, ""
    for sheet_id, (name, rows) in enumerate(sheets, 1):
        body = ""
        for row_number, cells in enumerate(rows, 1):
            body += f'<row r="{row_number}">'
            for col_index, text in enumerate(cells):
                value = "/"
                if text is not None:
                    value = f' t="s"><v>{shared_strings.setdefault(text, len(shared_strings))}</v></c'
                body += f'<c r="{_column_letters(col_index)}{row_number}"{value}>'
            body += "</row>"
        parts[f"worksheets/sheet{sheet_id}.xml"] = (
            "worksheet",
            f"<sheetData>{body}</sheetData>",
        )
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="rId{sheet_id}"/>'
        )
    escaped_texts = (escape(text, {"\r": "&#13;"}) for text in shared_strings)
    strings_xml = "".join(
        f'<si><t xml:space="preserve">{text}</t></si>' for text in escaped_texts
    )
    parts["sharedStrings.xml"] = "sharedStrings", strings_xml

    part_types = {
        "workbook.xml": "sheet.main",
        **{path: kind for path, (kind, _) in parts.items()},
    }
    overrides = "".join(
        f'<Override PartName="/xl/{path}" ContentType="{SHEET_TYPE}.{kind}+xml"/>'
        for path, kind in part_types.items()
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "[Content_Types].xml",
            f'<Types xmlns="{OOXML_BASE_URI}/package/2006/content-types"><Default Extension="rels" '
            'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f"{overrides}</Types>",
        )
        archive.writestr(
            "_rels/.rels", _relationships([("officeDocument", "xl/workbook.xml")])
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {SPREADSHEET_XMLNS} xmlns:r="{RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            _relationships([(kind, path) for path, (kind, _) in parts.items()]),
        )
        for path, (kind, body) in parts.items():
            root = "sst" if kind == "sharedStrings" else kind
            archive.writestr(
                f"xl/{path}", f"<{root} {SPREADSHEET_XMLNS}>{body}</{root}>"
            )
    return buffer.getvalue()


def _page_content(title: str, rows: list[list[str | None]]) -> tuple[bytes, int]:
    """Draw a bordered table and its title bottom-up; return the content stream and page height."""

    def draw_text(x: int, y: int, text: str) -> str:
        escaped = text.translate({92: "\\\\", 40: "\\(", 41: "\\)", 13: "\\r"})
        return f"BT /F1 8 Tf {x} {y} Td ({escaped}) Tj ET"

    commands, bottom = [], MARGIN
    for cells in reversed(rows):
        height = LINE_HEIGHT * (
            2 + max(((text or "").count("\n") for text in cells), default=0)
        )
        for col_index, text in enumerate(cells):
            left = MARGIN + col_index * CELL_WIDTH
            commands.append(f"{left} {bottom} {CELL_WIDTH} {height} re S")
            for line_no, line in enumerate(text.split("\n") if text else [], 1):
                commands.append(
                    draw_text(left + 4, bottom + height - line_no * LINE_HEIGHT, line)
                )
        bottom += height
    commands.append(draw_text(MARGIN, bottom + LINE_HEIGHT, title))
    return "\n".join(commands).encode("cp1252", "replace"), bottom + MARGIN


def build_pdf(sheets: Sheets) -> bytes:
    """Render sheets as PDF tables, replacing characters the standard font lacks with "?"."""
    pages = [
        (title, batch)
        for title, rows in sheets
        for batch in batched(rows, ROWS_PER_PAGE)
    ]
    page_refs = " ".join(f"{4 + 2 * n} 0 R" for n in range(len(pages)))
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        f"<< /Type /Pages /Kids [{page_refs}] /Count {len(pages)} >>".encode(),
        b"<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica /Encoding /WinAnsiEncoding >>",
    ]
    for title, rows in pages:
        content, height = _page_content(title, rows)
        width = 2 * MARGIN + CELL_WIDTH * max(map(len, rows))
        stream = zlib.compress(content)
        objects += [
            f"<< /Type /Page /Parent 2 0 R /MediaBox [0 0 {width} {height}] "
            f"/Resources << /Font << /F1 3 0 R >> >> /Contents {len(objects) + 2} 0 R >>".encode(),
            b"<< /Length %d /Filter /FlateDecode >>\nstream\n%s\nendstream"
            % (len(stream), stream),
        ]
    document = b"%PDF-1.4\n"
    xref = b"0000000000 65535 f \n"
    for object_id, body in enumerate(objects, 1):
        xref += b"%010d 00000 n \n" % len(document)
        document += b"%d 0 obj\n%s\nendobj\n" % (object_id, body)
    size = len(objects) + 1
    trailer = (
        f"trailer\n<< /Size {size} /Root 1 0 R >>\nstartxref\n{len(document)}\n%%EOF\n"
    )
    return document + b"xref\n0 %d\n" % size + xref + trailer.encode()
