"""Read marked elements' text out of detail-page HTML.

Detail pages mark their fields with data-automation attributes. This module walks a
page once with the standard library's event parser and returns the text of the first
element carrying each wanted marker. It is the only per-row Python in the detail path;
Spark calls it through one Arrow UDF (see ``detail_fields``).

Text rules, the same as a tree-building parser gives:

* An element's text is its descendant text nodes in document order, entities decoded,
  with script, style and template content and comments left out. Each node is trimmed
  of Unicode white space, empty nodes are dropped, and the rest are joined by the
  separator (one space for fields, a line break for the ad body).
* Elements nest by a tag stack. An end tag closes the most recent open element of that
  name and everything opened after it; an end tag with no open element is ignored.
  Elements still open at the end of input are closed there. Void elements never hold
  content.
* A marker matches on exact attribute value. A wanted tag name, if given, must match
  too, so the body marker on a ``section`` is not the body.
"""

from __future__ import annotations

from html.parser import HTMLParser

# HTML void elements plus the legacy ones parsers treat the same way.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr "
    "basefont bgsound command frame image isindex keygen menuitem nextid spacer".split()
)

# Elements whose text is not page text.
HIDDEN_TEXT_ELEMENTS = frozenset(["script", "style", "template"])


class _MarkedText(HTMLParser):
    def __init__(self, wanted):
        # wanted: list of (marker value, required tag or None)
        super().__init__(convert_charrefs=True)
        self.wanted = wanted
        self.found = [None] * len(wanted)
        self.open_target = [None] * len(wanted)
        self.stack = []
        self.open_names = {}
        self.hidden = 0
        self.pending = []

    def _flush(self):
        if not self.pending:
            return
        text = "".join(self.pending)
        self.pending = []
        if self.hidden:
            return
        text = text.strip()
        if not text:
            return
        for i, node in enumerate(self.open_target):
            if node is not None:
                self.found[i].append(text)

    def _push(self, tag, attrs):
        node = [tag]
        marker = None
        for name, value in attrs:
            if name == "data-automation":
                marker = value
        if marker is not None:
            for i, (value, need_tag) in enumerate(self.wanted):
                if self.found[i] is None and value == marker and (need_tag is None or need_tag == tag):
                    self.found[i] = []
                    self.open_target[i] = node
        self.stack.append(node)
        self.open_names[tag] = self.open_names.get(tag, 0) + 1
        if tag in HIDDEN_TEXT_ELEMENTS:
            self.hidden += 1

    def _pop(self):
        node = self.stack.pop()
        tag = node[0]
        self.open_names[tag] -= 1
        if tag in HIDDEN_TEXT_ELEMENTS:
            self.hidden -= 1
        for i, target in enumerate(self.open_target):
            if target is node:
                self.open_target[i] = None

    def _close(self, tag):
        if not self.open_names.get(tag):
            return
        while self.stack:
            top = self.stack[-1][0]
            self._pop()
            if top == tag:
                return

    def handle_starttag(self, tag, attrs):
        self._flush()
        self._push(tag, attrs)
        if tag in VOID_ELEMENTS:
            self._close(tag)

    def handle_startendtag(self, tag, attrs):
        self._flush()
        self._push(tag, attrs)
        self._close(tag)

    def handle_endtag(self, tag):
        self._flush()
        if tag in VOID_ELEMENTS:
            return
        self._close(tag)

    def handle_data(self, data):
        self.pending.append(data)

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def unknown_decl(self, data):
        self._flush()
        if data.upper().startswith("CDATA["):
            self.pending.append(data[len("CDATA["):])
            self._flush()


def marked_texts(html, wanted, separators):
    """Text of the first element for each (marker, tag) in ``wanted``.

    Returns one value per wanted marker: NULL (None) when no element carries it,
    otherwise its text nodes joined by the matching entry of ``separators``.
    """
    if html is None:
        return [None] * len(wanted)
    parser = _MarkedText(wanted)
    parser.feed(html)
    parser.close()
    parser._flush()
    out = []
    for nodes, sep in zip(parser.found, separators):
        out.append(None if nodes is None else sep.join(nodes))
    return out
